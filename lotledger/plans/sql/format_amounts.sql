-- Sale amounts with two decimals and thousands separators: values exactly halfway between two
-- cents round away from zero, every other value to the nearest cent of its exact binary value.
SELECT sales_id,
       CASE WHEN overall_sales_amount * 8 = floor(overall_sales_amount * 8)
                 AND abs(overall_sales_amount) * 100 - floor(abs(overall_sales_amount) * 100) = 0.5
            THEN format('{:,.2f}', CAST(round(CAST(overall_sales_amount AS DECIMAL(38,10)), 2) AS DOUBLE))
            ELSE format('{:,.2f}', overall_sales_amount) END AS amount_text,
       CASE WHEN overall_sales_cost * 8 = floor(overall_sales_cost * 8)
                 AND abs(overall_sales_cost) * 100 - floor(abs(overall_sales_cost) * 100) = 0.5
            THEN format('{:,.2f}', CAST(round(CAST(overall_sales_cost AS DECIMAL(38,10)), 2) AS DOUBLE))
            ELSE format('{:,.2f}', overall_sales_cost) END AS cost_text,
       CASE WHEN total_profit * 8 = floor(total_profit * 8)
                 AND abs(total_profit) * 100 - floor(abs(total_profit) * 100) = 0.5
            THEN format('{:,.2f}', CAST(round(CAST(total_profit AS DECIMAL(38,10)), 2) AS DOUBLE))
            ELSE format('{:,.2f}', total_profit) END AS profit_text
FROM sale_orders
