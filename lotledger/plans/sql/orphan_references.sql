-- Per stored reference column: non-null values and those whose parent row is missing.
SELECT 'purchase_orders.supplier_id' AS reference, COUNT(c.supplier_id) AS checked,
       COUNT(c.supplier_id) FILTER (WHERE c.supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)) AS orphans
FROM purchase_orders c
UNION ALL
SELECT 'purchase_orders.order_by_user_id' AS reference, COUNT(c.order_by_user_id) AS checked,
       COUNT(c.order_by_user_id) FILTER (WHERE c.order_by_user_id NOT IN (SELECT user_id FROM staff_users WHERE user_id IS NOT NULL)) AS orphans
FROM purchase_orders c
UNION ALL
SELECT 'purchase_lines.inventory_id' AS reference, COUNT(c.inventory_id) AS checked,
       COUNT(c.inventory_id) FILTER (WHERE c.inventory_id NOT IN (SELECT inventory_id FROM catalog_items WHERE inventory_id IS NOT NULL)) AS orphans
FROM purchase_lines c
UNION ALL
SELECT 'purchase_lines.purchase_order_id' AS reference, COUNT(c.purchase_order_id) AS checked,
       COUNT(c.purchase_order_id) FILTER (WHERE c.purchase_order_id NOT IN (SELECT purchase_order_id FROM purchase_orders WHERE purchase_order_id IS NOT NULL)) AS orphans
FROM purchase_lines c
UNION ALL
SELECT 'batch_orders.inventory_id' AS reference, COUNT(c.inventory_id) AS checked,
       COUNT(c.inventory_id) FILTER (WHERE c.inventory_id NOT IN (SELECT inventory_id FROM catalog_items WHERE inventory_id IS NOT NULL)) AS orphans
FROM batch_orders c
UNION ALL
SELECT 'batch_orders.order_by_user_id' AS reference, COUNT(c.order_by_user_id) AS checked,
       COUNT(c.order_by_user_id) FILTER (WHERE c.order_by_user_id NOT IN (SELECT user_id FROM staff_users WHERE user_id IS NOT NULL)) AS orphans
FROM batch_orders c
UNION ALL
SELECT 'batch_lines.inventory_id' AS reference, COUNT(c.inventory_id) AS checked,
       COUNT(c.inventory_id) FILTER (WHERE c.inventory_id NOT IN (SELECT inventory_id FROM catalog_items WHERE inventory_id IS NOT NULL)) AS orphans
FROM batch_lines c
UNION ALL
SELECT 'batch_lines.batch_order_id' AS reference, COUNT(c.batch_order_id) AS checked,
       COUNT(c.batch_order_id) FILTER (WHERE c.batch_order_id NOT IN (SELECT batch_order_id FROM batch_orders WHERE batch_order_id IS NOT NULL)) AS orphans
FROM batch_lines c
UNION ALL
SELECT 'sale_orders.created_by_user_id' AS reference, COUNT(c.created_by_user_id) AS checked,
       COUNT(c.created_by_user_id) FILTER (WHERE c.created_by_user_id NOT IN (SELECT user_id FROM staff_users WHERE user_id IS NOT NULL)) AS orphans
FROM sale_orders c
UNION ALL
SELECT 'sale_details.inventory_id' AS reference, COUNT(c.inventory_id) AS checked,
       COUNT(c.inventory_id) FILTER (WHERE c.inventory_id NOT IN (SELECT inventory_id FROM catalog_items WHERE inventory_id IS NOT NULL)) AS orphans
FROM sale_details c
UNION ALL
SELECT 'sale_details.sales_id' AS reference, COUNT(c.sales_id) AS checked,
       COUNT(c.sales_id) FILTER (WHERE c.sales_id NOT IN (SELECT sales_id FROM sale_orders WHERE sales_id IS NOT NULL)) AS orphans
FROM sale_details c
UNION ALL
SELECT 'stock_lots.inventory_id' AS reference, COUNT(c.inventory_id) AS checked,
       COUNT(c.inventory_id) FILTER (WHERE c.inventory_id NOT IN (SELECT inventory_id FROM catalog_items WHERE inventory_id IS NOT NULL)) AS orphans
FROM stock_lots c
UNION ALL
SELECT 'stock_lots.purchase_order_details_id' AS reference, COUNT(c.purchase_order_details_id) AS checked,
       COUNT(c.purchase_order_details_id) FILTER (WHERE c.purchase_order_details_id NOT IN (SELECT purchase_order_details_id FROM purchase_lines WHERE purchase_order_details_id IS NOT NULL)) AS orphans
FROM stock_lots c
UNION ALL
SELECT 'stock_lots.batch_order_id' AS reference, COUNT(c.batch_order_id) AS checked,
       COUNT(c.batch_order_id) FILTER (WHERE c.batch_order_id NOT IN (SELECT batch_order_id FROM batch_orders WHERE batch_order_id IS NOT NULL)) AS orphans
FROM stock_lots c
UNION ALL
SELECT 'stock_draws.item_stock_in_id' AS reference, COUNT(c.item_stock_in_id) AS checked,
       COUNT(c.item_stock_in_id) FILTER (WHERE c.item_stock_in_id NOT IN (SELECT item_stock_in_id FROM stock_lots WHERE item_stock_in_id IS NOT NULL)) AS orphans
FROM stock_draws c
UNION ALL
SELECT 'stock_draws.batch_order_details_id' AS reference, COUNT(c.batch_order_details_id) AS checked,
       COUNT(c.batch_order_details_id) FILTER (WHERE c.batch_order_details_id NOT IN (SELECT batch_order_details_id FROM batch_lines WHERE batch_order_details_id IS NOT NULL)) AS orphans
FROM stock_draws c
UNION ALL
SELECT 'stock_draws.sales_details_id' AS reference, COUNT(c.sales_details_id) AS checked,
       COUNT(c.sales_details_id) FILTER (WHERE c.sales_details_id NOT IN (SELECT sales_details_id FROM sale_details WHERE sales_details_id IS NOT NULL)) AS orphans
FROM stock_draws c
