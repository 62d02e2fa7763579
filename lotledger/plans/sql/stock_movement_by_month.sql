-- Per item and calendar month: quantity and value received and drawn.
WITH ins AS (
    SELECT inventory_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
           SUM(CAST(quantity AS DECIMAL(18,6))::DECIMAL(38,6)) AS iq,
           SUM(CAST(quantity AS DECIMAL(18,6))::DECIMAL(38,6) * CAST(cost AS DECIMAL(18,6))::DECIMAL(38,6)) AS ic
    FROM stock_lots GROUP BY ALL
), outs AS (
    SELECT l.inventory_id, CAST(date_trunc('month', d.created_at) AS DATE) AS month,
           SUM(CAST(d.quantity AS DECIMAL(18,6))::DECIMAL(38,6)) AS oq,
           SUM(CAST(d.quantity AS DECIMAL(18,6))::DECIMAL(38,6) * CAST(l.cost AS DECIMAL(18,6))::DECIMAL(38,6)) AS oc
    FROM stock_draws d JOIN stock_lots l ON d.item_stock_in_id = l.item_stock_in_id
    GROUP BY ALL
)
SELECT COALESCE(ins.inventory_id, outs.inventory_id) AS inventory_id,
       COALESCE(ins.month, outs.month) AS month,
       CAST(COALESCE(iq, 0) AS DOUBLE) AS in_quantity, CAST(COALESCE(ic, 0) AS DOUBLE) AS in_cost,
       CAST(COALESCE(oq, 0) AS DOUBLE) AS out_quantity, CAST(COALESCE(oc, 0) AS DOUBLE) AS out_cost,
       CAST(COALESCE(iq, 0) - COALESCE(oq, 0) AS DOUBLE) AS net_quantity
FROM ins FULL OUTER JOIN outs ON ins.inventory_id = outs.inventory_id AND ins.month = outs.month
