-- Value and BO- code pairs of every batch.
SELECT batch_order_id AS value, printf('BO-%06d', id_seq) AS label FROM batch_orders
