-- Open lots while the earliest batch that has lines is edited: its draws, and all draws with
-- no batch line, are ignored (SQL NOT IN); each lot carries its purchase order code.
WITH target AS (
    SELECT batch_order_id FROM batch_orders
    WHERE batch_order_id IN (SELECT batch_order_id FROM batch_lines)
    ORDER BY id_seq LIMIT 1
), counted AS (
    SELECT * FROM stock_draws
    WHERE batch_order_details_id NOT IN (
        SELECT batch_order_details_id FROM batch_lines WHERE batch_order_id = (SELECT batch_order_id FROM target))
), drawn AS (
    SELECT item_stock_in_id, SUM(CAST(quantity AS DECIMAL(18,6))::DECIMAL(38,6)) AS drawn
    FROM counted GROUP BY item_stock_in_id
)
SELECT l.inventory_id, l.item_stock_in_id, l.id_seq, l.cost,
       CAST(CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6) - COALESCE(d.drawn, 0) AS DOUBLE) AS remaining_quantity,
       CAST(CAST(l.cost AS DECIMAL(18,6))::DECIMAL(38,6) * (CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6) - COALESCE(d.drawn, 0)) AS DOUBLE) AS total_cost,
       CASE WHEN po.id_seq IS NOT NULL THEN printf('PO-%06d', po.id_seq) END AS purchase_order_id
FROM stock_lots l
LEFT JOIN drawn d ON l.item_stock_in_id = d.item_stock_in_id
LEFT JOIN purchase_lines pl ON l.purchase_order_details_id = pl.purchase_order_details_id
LEFT JOIN purchase_orders po ON pl.purchase_order_id = po.purchase_order_id
WHERE d.drawn IS NULL OR d.drawn <> CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6)
