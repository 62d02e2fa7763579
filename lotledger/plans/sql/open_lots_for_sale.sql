-- Open lots while the earliest sale that has lines is edited: its draws, and all draws with
-- no sale line, are ignored (SQL NOT IN); each lot carries its producing batch's code.
WITH target AS (
    SELECT sales_id FROM sale_orders
    WHERE sales_id IN (SELECT sales_id FROM sale_details)
    ORDER BY id_seq LIMIT 1
), counted AS (
    SELECT * FROM stock_draws
    WHERE sales_details_id NOT IN (
        SELECT sales_details_id FROM sale_details WHERE sales_id = (SELECT sales_id FROM target))
), drawn AS (
    SELECT item_stock_in_id, SUM(CAST(quantity AS DECIMAL(18,6))::DECIMAL(38,6)) AS drawn
    FROM counted GROUP BY item_stock_in_id
)
SELECT l.inventory_id, l.item_stock_in_id, l.id_seq, l.cost,
       CAST(CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6) - COALESCE(d.drawn, 0) AS DOUBLE) AS remaining_quantity,
       CAST(CAST(l.cost AS DECIMAL(18,6))::DECIMAL(38,6) * (CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6) - COALESCE(d.drawn, 0)) AS DOUBLE) AS total_cost,
       CASE WHEN bo.id_seq IS NOT NULL THEN printf('BO-%06d', bo.id_seq) END AS batch_order_id
FROM stock_lots l
LEFT JOIN drawn d ON l.item_stock_in_id = d.item_stock_in_id
LEFT JOIN batch_orders bo ON l.batch_order_id = bo.batch_order_id
WHERE d.drawn IS NULL OR d.drawn <> CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6)
