-- Lots whose draws exceed what was received, with the excess.
WITH drawn AS (
    SELECT item_stock_in_id, SUM(CAST(quantity AS DECIMAL(18,6))::DECIMAL(38,6)) AS drawn, COUNT(*) AS n
    FROM stock_draws GROUP BY item_stock_in_id
)
SELECT l.item_stock_in_id, l.inventory_id, l.quantity, CAST(d.drawn AS DOUBLE) AS drawn_quantity,
       CAST(d.drawn - CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6) AS DOUBLE) AS excess_quantity,
       CAST((d.drawn - CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6)) * CAST(l.cost AS DECIMAL(18,6))::DECIMAL(38,6) AS DOUBLE) AS excess_cost,
       d.n AS draw_count
FROM stock_lots l JOIN drawn d ON l.item_stock_in_id = d.item_stock_in_id
WHERE d.drawn > CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6)
