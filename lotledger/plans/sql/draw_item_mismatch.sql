-- Draws taking stock from a lot of another item than the batch or sale line they serve.
SELECT d.item_stock_out_id, d.item_stock_in_id, l.inventory_id AS lot_item,
       COALESCE(bl.inventory_id, sd.inventory_id) AS line_item,
       CASE WHEN bl.inventory_id IS NOT NULL THEN 'batch' ELSE 'sale' END AS line_kind
FROM stock_draws d
JOIN stock_lots l ON d.item_stock_in_id = l.item_stock_in_id
LEFT JOIN batch_lines bl ON d.batch_order_details_id = bl.batch_order_details_id
LEFT JOIN sale_details sd ON d.sales_details_id = sd.sales_details_id
WHERE COALESCE(bl.inventory_id, sd.inventory_id) IS NOT NULL
  AND l.inventory_id <> COALESCE(bl.inventory_id, sd.inventory_id)
