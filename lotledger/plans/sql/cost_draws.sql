-- Every draw with the item and unit cost of the lot it names.
SELECT d.item_stock_out_id, d.item_stock_in_id, d.quantity, d.status, d.batch_order_details_id,
       d.sales_details_id, l.inventory_id, l.cost,
       CAST(CAST(d.quantity AS DECIMAL(18,6))::DECIMAL(38,6) * CAST(l.cost AS DECIMAL(18,6))::DECIMAL(38,6) AS DOUBLE) AS draw_cost
FROM stock_draws d JOIN stock_lots l ON d.item_stock_in_id = l.item_stock_in_id
