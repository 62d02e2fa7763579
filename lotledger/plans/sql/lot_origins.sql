-- Each lot with the code of the purchase order or batch that produced it.
SELECT l.item_stock_in_id, l.inventory_id,
       CASE WHEN l.purchase_order_details_id IS NOT NULL THEN 'purchase'
            WHEN l.batch_order_id IS NOT NULL THEN 'batch' ELSE 'none' END AS origin,
       CASE WHEN po.id_seq IS NOT NULL THEN printf('PO-%06d', po.id_seq) END AS purchase_code,
       CASE WHEN bo.id_seq IS NOT NULL THEN printf('BO-%06d', bo.id_seq) END AS batch_code
FROM stock_lots l
LEFT JOIN purchase_lines pl ON l.purchase_order_details_id = pl.purchase_order_details_id
LEFT JOIN purchase_orders po ON pl.purchase_order_id = po.purchase_order_id
LEFT JOIN batch_orders bo ON l.batch_order_id = bo.batch_order_id
