-- Per sale: revenue from its lines, cost of goods drawn at lot cost, margin, and the gap to stored profit.
WITH la AS (
    SELECT sales_id, SUM(CAST(quantity AS DECIMAL(18,6))::DECIMAL(38,6) * CAST(amount AS DECIMAL(18,6))::DECIMAL(38,6)) AS la
    FROM sale_details GROUP BY sales_id
), gc AS (
    SELECT sd.sales_id, SUM(CAST(d.quantity AS DECIMAL(18,6))::DECIMAL(38,6) * CAST(l.cost AS DECIMAL(18,6))::DECIMAL(38,6)) AS gc
    FROM stock_draws d
    JOIN sale_details sd ON d.sales_details_id = sd.sales_details_id
    JOIN stock_lots l ON d.item_stock_in_id = l.item_stock_in_id
    GROUP BY sd.sales_id
)
SELECT s.sales_id, s.sales_type, s.status,
       CAST(COALESCE(la, 0) AS DOUBLE) AS line_amount, CAST(COALESCE(gc, 0) AS DOUBLE) AS goods_cost,
       CAST(COALESCE(la, 0) - COALESCE(gc, 0) AS DOUBLE) AS margin, s.total_profit,
       CAST(CAST(s.total_profit AS DECIMAL(18,6))::DECIMAL(38,6) - (COALESCE(la, 0) - COALESCE(gc, 0)) AS DOUBLE) AS profit_gap
FROM sale_orders s LEFT JOIN la USING (sales_id) LEFT JOIN gc USING (sales_id)
