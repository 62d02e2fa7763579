-- Lots not exactly used up, with the quantity left and its value at the lot's cost.
WITH drawn AS (
    SELECT item_stock_in_id, SUM(CAST(quantity AS DECIMAL(18,6))::DECIMAL(38,6)) AS drawn
    FROM stock_draws GROUP BY item_stock_in_id
)
SELECT l.item_stock_in_id, l.inventory_id, l.id_seq, l.cost,
       CAST(CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6) - COALESCE(d.drawn, 0) AS DOUBLE) AS remaining_quantity,
       CAST(CAST(l.cost AS DECIMAL(18,6))::DECIMAL(38,6) * (CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6) - COALESCE(d.drawn, 0)) AS DOUBLE) AS total_cost
FROM stock_lots l LEFT JOIN drawn d ON l.item_stock_in_id = d.item_stock_in_id
WHERE d.drawn IS NULL OR d.drawn <> CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6)
