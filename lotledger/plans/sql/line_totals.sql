-- Extended totals of purchase and sale lines as plain double products.
SELECT 'purchase' AS kind, purchase_order_details_id AS line_id, purchase_order_id AS parent_id, quantity * cost AS total
FROM purchase_lines
UNION ALL
SELECT 'sale', sales_details_id, sales_id, quantity * amount FROM sale_details
