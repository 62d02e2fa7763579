-- Value and PO- code pairs of every purchase order.
SELECT purchase_order_id AS value, printf('PO-%06d', id_seq) AS label FROM purchase_orders
