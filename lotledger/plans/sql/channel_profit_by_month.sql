-- Sales count, amount, cost and stored profit per channel, status and month of sale.
SELECT sales_type, status, CAST(date_trunc('month', sales_date) AS DATE) AS month, COUNT(*) AS sales,
       CAST(SUM(CAST(overall_sales_amount AS DECIMAL(18,6))::DECIMAL(38,6)) AS DOUBLE) AS amount,
       CAST(SUM(CAST(overall_sales_cost AS DECIMAL(18,6))::DECIMAL(38,6)) AS DOUBLE) AS cost,
       CAST(SUM(CAST(total_profit AS DECIMAL(18,6))::DECIMAL(38,6)) AS DOUBLE) AS profit
FROM sale_orders GROUP BY ALL
