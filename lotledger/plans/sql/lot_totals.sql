-- Per item with lots: value and quantity held in open lots, and the count of all its lots.
WITH drawn AS (
    SELECT item_stock_in_id, SUM(CAST(quantity AS DECIMAL(18,6))::DECIMAL(38,6)) AS drawn
    FROM stock_draws GROUP BY item_stock_in_id
), b AS (
    SELECT l.inventory_id,
           (d.drawn IS NULL OR d.drawn <> CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6)) AS is_open,
           CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6) - COALESCE(d.drawn, 0) AS rq,
           CAST(l.cost AS DECIMAL(18,6))::DECIMAL(38,6) * (CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6) - COALESCE(d.drawn, 0)) AS tc
    FROM stock_lots l LEFT JOIN drawn d ON l.item_stock_in_id = d.item_stock_in_id
)
SELECT inventory_id,
       CAST(COALESCE(SUM(CASE WHEN is_open THEN tc END), 0) AS DOUBLE) AS overall_total_cost,
       CAST(COALESCE(SUM(CASE WHEN is_open THEN rq END), 0) AS DOUBLE) AS overall_total_remaining_quantity,
       COUNT(*) AS count
FROM b GROUP BY inventory_id
