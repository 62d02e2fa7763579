-- Per catalogue item: received, drawn and remaining quantity and value at each lot's own cost.
WITH ins AS (
    SELECT inventory_id,
           SUM(CAST(quantity AS DECIMAL(18,6))::DECIMAL(38,6)) AS iq,
           SUM(CAST(quantity AS DECIMAL(18,6))::DECIMAL(38,6) * CAST(cost AS DECIMAL(18,6))::DECIMAL(38,6)) AS ic
    FROM stock_lots GROUP BY inventory_id
), outs AS (
    SELECT l.inventory_id,
           SUM(CAST(d.quantity AS DECIMAL(18,6))::DECIMAL(38,6)) AS oq,
           SUM(CAST(d.quantity AS DECIMAL(18,6))::DECIMAL(38,6) * CAST(l.cost AS DECIMAL(18,6))::DECIMAL(38,6)) AS oc
    FROM stock_draws d JOIN stock_lots l ON d.item_stock_in_id = l.item_stock_in_id
    GROUP BY l.inventory_id
), v AS (
    SELECT i.*, COALESCE(iq, 0) AS iq, COALESCE(ic, 0) AS ic, COALESCE(oq, 0) AS oq, COALESCE(oc, 0) AS oc
    FROM catalog_items i LEFT JOIN ins USING (inventory_id) LEFT JOIN outs USING (inventory_id)
)
SELECT inventory_id, id_seq, item_name, item_description, item_type, item_measurement,
       item_measurement_type, created_at, updated_at,
       printf('IT-%06d', id_seq) AS custom_id,
       struct_pack(quantity := CAST(iq AS DOUBLE), total_cost := CAST(ic AS DOUBLE)) AS total_stock_in,
       struct_pack(quantity := CAST(oq AS DOUBLE), total_cost := CAST(oc AS DOUBLE)) AS total_stock_out,
       struct_pack(remaining_quantity := CAST(iq - oq AS DOUBLE),
                   remaining_cost := CAST(ic - oc AS DOUBLE)) AS remaining_stocks
FROM v
