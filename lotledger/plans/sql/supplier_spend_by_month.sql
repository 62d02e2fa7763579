-- Purchase spend per supplier, month and status: line totals beside stored header totals.
WITH lt AS (
    SELECT purchase_order_id, SUM(CAST(quantity AS DECIMAL(18,6))::DECIMAL(38,6) * CAST(cost AS DECIMAL(18,6))::DECIMAL(38,6)) AS lt
    FROM purchase_lines GROUP BY purchase_order_id
), agg AS (
    SELECT po.supplier_id, CAST(date_trunc('month', po.order_date) AS DATE) AS month, po.status,
           COUNT(*) AS orders, COALESCE(SUM(lt.lt), 0) AS ls,
           SUM(CAST(po.overall_purchase_cost AS DECIMAL(18,6))::DECIMAL(38,6)) AS hs
    FROM purchase_orders po LEFT JOIN lt USING (purchase_order_id) GROUP BY ALL
)
SELECT agg.supplier_id, s.supplier_name, month, status, orders,
       CAST(ls AS DOUBLE) AS line_spend, CAST(hs AS DOUBLE) AS header_spend
FROM agg LEFT JOIN suppliers s ON agg.supplier_id = s.supplier_id
