-- Row count of every listed table (no day bounds).
SELECT 'suppliers' AS listing, COUNT(*) AS count FROM suppliers
UNION ALL SELECT 'items', COUNT(*) FROM catalog_items
UNION ALL SELECT 'purchase_orders', COUNT(*) FROM purchase_orders
UNION ALL SELECT 'batch_orders', COUNT(*) FROM batch_orders
UNION ALL SELECT 'sales', COUNT(*) FROM sale_orders
