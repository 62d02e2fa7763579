-- Every sale with code, seller, channel, stored totals, creator's name and its lines.
WITH lines AS (
    SELECT sd.sales_id,
           list(struct_pack(sales_details_id := sd.sales_details_id, inventory_id := sd.inventory_id,
                            quantity := sd.quantity, amount := sd.amount, total_amount := sd.quantity * sd.amount,
                            complete_item_name := rtrim(rtrim(CAST(CAST(i.item_measurement AS DECIMAL(38,15)) AS VARCHAR), '0'), '.') || i.item_measurement_type || ' ' || i.item_name) ORDER BY sd.id_seq) AS details
    FROM sale_details sd LEFT JOIN catalog_items i ON sd.inventory_id = i.inventory_id
    GROUP BY sd.sales_id
)
SELECT s.sales_id, printf('SA-%06d', s.id_seq) AS custom_id, s.id_seq, s.status, s.seller_name, s.sales_date,
       s.sales_type, s.overall_sales_cost, s.overall_sales_amount, s.total_profit, s.notes,
       u.full_name AS created_by, s.created_at, COALESCE(l.details, []) AS sales_details
FROM sale_orders s
LEFT JOIN lines l ON s.sales_id = l.sales_id
LEFT JOIN staff_users u ON s.created_by_user_id = u.user_id
