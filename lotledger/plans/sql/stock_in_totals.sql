-- Per item: quantity received into lots and its value at lot cost.
SELECT inventory_id,
       CAST(SUM(CAST(quantity AS DECIMAL(18,6))::DECIMAL(38,6)) AS DOUBLE) AS quantity,
       CAST(SUM(CAST(quantity AS DECIMAL(18,6))::DECIMAL(38,6) * CAST(cost AS DECIMAL(18,6))::DECIMAL(38,6)) AS DOUBLE) AS total_cost
FROM stock_lots GROUP BY inventory_id
