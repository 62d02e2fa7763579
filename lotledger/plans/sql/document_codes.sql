-- Display code of every master row and document.
SELECT 'supplier' AS entity, supplier_id AS id, CASE WHEN id_seq IS NOT NULL THEN printf('SP-%06d', id_seq) END AS custom_id FROM suppliers
UNION ALL SELECT 'item', inventory_id, CASE WHEN id_seq IS NOT NULL THEN printf('IT-%06d', id_seq) END FROM catalog_items
UNION ALL SELECT 'purchase_order', purchase_order_id, CASE WHEN id_seq IS NOT NULL THEN printf('PO-%06d', id_seq) END FROM purchase_orders
UNION ALL SELECT 'batch_order', batch_order_id, CASE WHEN id_seq IS NOT NULL THEN printf('BO-%06d', id_seq) END FROM batch_orders
UNION ALL SELECT 'sale', sales_id, CASE WHEN id_seq IS NOT NULL THEN printf('SA-%06d', id_seq) END FROM sale_orders
