-- Value held in open lots per item, bucketed by lot age in whole days on 2025-11-01 00:00.
WITH drawn AS (
    SELECT item_stock_in_id, SUM(CAST(quantity AS DECIMAL(18,6))::DECIMAL(38,6)) AS drawn
    FROM stock_draws GROUP BY item_stock_in_id
), b AS (
    SELECT l.inventory_id,
           floor(epoch_us(TIMESTAMP '2025-11-01 00:00:00' - l.created_at) / 86400000000) AS age,
           CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6) - COALESCE(d.drawn, 0) AS rq,
           CAST(l.cost AS DECIMAL(18,6))::DECIMAL(38,6) * (CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6) - COALESCE(d.drawn, 0)) AS tc
    FROM stock_lots l LEFT JOIN drawn d ON l.item_stock_in_id = d.item_stock_in_id
    WHERE (d.drawn IS NULL OR d.drawn <> CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6))
      AND l.created_at <= TIMESTAMP '2025-11-01 00:00:00'
)
SELECT inventory_id,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180'
            WHEN age <= 365 THEN '181-365' ELSE '>365' END AS bucket,
       COUNT(*) AS lots, CAST(SUM(rq) AS DOUBLE) AS remaining_quantity, CAST(SUM(tc) AS DOUBLE) AS total_cost
FROM b GROUP BY ALL
