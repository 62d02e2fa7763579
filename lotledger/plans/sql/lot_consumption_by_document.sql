WITH served AS (
    SELECT 'batch' AS document_kind, b.batch_order_id AS document_id, d.* FROM stock_draws d JOIN batch_lines b USING (batch_order_details_id)
    UNION ALL BY NAME
    SELECT 'sale' AS document_kind, s.sales_id AS document_id, d.* FROM stock_draws d JOIN sale_details s USING (sales_details_id)
)
SELECT s.document_kind, s.document_id, s.item_stock_in_id, l.inventory_id,
       CASE WHEN l.purchase_order_details_id IS NOT NULL THEN 'purchase' WHEN l.batch_order_id IS NOT NULL THEN 'batch' ELSE 'none' END AS source_kind,
       CASE WHEN l.purchase_order_details_id IS NOT NULL THEN p.purchase_order_id ELSE l.batch_order_id END AS source_id,
       count(*) AS draws, sum(s.quantity::DECIMAL(18,6))::DOUBLE AS quantity, l.cost AS unit_cost,
       sum(s.quantity::DECIMAL(22,6) * l.cost::DECIMAL(16,6))::DOUBLE AS total_cost
FROM served s JOIN stock_lots l USING (item_stock_in_id) LEFT JOIN purchase_lines p ON p.purchase_order_details_id = l.purchase_order_details_id
WHERE s.document_id IS NOT NULL
GROUP BY s.document_kind, s.document_id, s.item_stock_in_id, l.inventory_id, l.purchase_order_details_id, l.batch_order_id, p.purchase_order_id, l.cost
