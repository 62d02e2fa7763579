-- Stock per item as it stood at 2025-01-01 00:00: only lots and draws created by then count.
WITH ins AS (
    SELECT inventory_id, SUM(CAST(quantity AS DECIMAL(18,6))::DECIMAL(38,6)) AS iq,
           SUM(CAST(quantity AS DECIMAL(18,6))::DECIMAL(38,6) * CAST(cost AS DECIMAL(18,6))::DECIMAL(38,6)) AS ic
    FROM stock_lots WHERE created_at <= TIMESTAMP '2025-01-01 00:00:00' GROUP BY inventory_id
), outs AS (
    SELECT l.inventory_id, SUM(CAST(d.quantity AS DECIMAL(18,6))::DECIMAL(38,6)) AS oq,
           SUM(CAST(d.quantity AS DECIMAL(18,6))::DECIMAL(38,6) * CAST(l.cost AS DECIMAL(18,6))::DECIMAL(38,6)) AS oc
    FROM stock_draws d JOIN stock_lots l ON d.item_stock_in_id = l.item_stock_in_id
    WHERE d.created_at <= TIMESTAMP '2025-01-01 00:00:00' GROUP BY l.inventory_id
), v AS (
    SELECT i.inventory_id, COALESCE(iq, 0) AS iq, COALESCE(ic, 0) AS ic, COALESCE(oq, 0) AS oq, COALESCE(oc, 0) AS oc
    FROM catalog_items i LEFT JOIN ins USING (inventory_id) LEFT JOIN outs USING (inventory_id)
    WHERE i.created_at <= TIMESTAMP '2025-01-01 00:00:00'
)
SELECT inventory_id, CAST(iq AS DOUBLE) AS in_quantity, CAST(ic AS DOUBLE) AS in_cost,
       CAST(oq AS DOUBLE) AS out_quantity, CAST(oc AS DOUBLE) AS out_cost,
       CAST(iq - oq AS DOUBLE) AS remaining_quantity, CAST(ic - oc AS DOUBLE) AS remaining_cost
FROM v
