WITH drawn AS (SELECT item_stock_in_id, sum(quantity::DECIMAL(18,6)) AS drawn FROM stock_draws GROUP BY 1),
other AS (
    SELECT DISTINCT d.item_stock_in_id FROM stock_draws d JOIN stock_lots l USING (item_stock_in_id)
    LEFT JOIN batch_lines b ON b.batch_order_details_id = d.batch_order_details_id
    LEFT JOIN sale_details s ON s.sales_details_id = d.sales_details_id
    WHERE CASE WHEN b.batch_order_details_id IS NOT NULL THEN b.inventory_id ELSE s.inventory_id END != l.inventory_id
), judged AS (
    SELECT o.supplier_id, coalesce(d.drawn > l.quantity::DECIMAL(18,6), false) AS overdrawn, m.item_stock_in_id IS NOT NULL AS mismatched
    FROM stock_lots l JOIN purchase_lines p USING (purchase_order_details_id) JOIN purchase_orders o ON o.purchase_order_id = p.purchase_order_id
    LEFT JOIN drawn d ON d.item_stock_in_id = l.item_stock_in_id LEFT JOIN other m ON m.item_stock_in_id = l.item_stock_in_id
)
SELECT s.supplier_id, s.supplier_name, count(j.supplier_id) AS lots, count(*) FILTER (overdrawn) AS overdrawn_lots,
       count(*) FILTER (mismatched) AS mismatched_lots, count(*) FILTER (overdrawn OR mismatched) AS flagged_lots,
       CASE WHEN count(j.supplier_id) > 0 THEN count(*) FILTER (overdrawn OR mismatched) / count(j.supplier_id) END AS flagged_share
FROM suppliers s LEFT JOIN judged j USING (supplier_id) GROUP BY s.supplier_id, s.supplier_name
