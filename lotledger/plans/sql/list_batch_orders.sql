-- Every batch with code, product label, ordering user, planned and actual figures, and its
-- lines (sorted by running number) each with its draws (sorted by running number).
WITH labels AS (
    SELECT i.inventory_id, rtrim(rtrim(CAST(CAST(i.item_measurement AS DECIMAL(38,15)) AS VARCHAR), '0'), '.') || i.item_measurement_type || ' ' || i.item_name AS complete_item_name FROM catalog_items i
), draws AS (
    SELECT batch_order_details_id,
           list(struct_pack(item_stock_out_id := item_stock_out_id, id_seq := id_seq, quantity := quantity,
                            status := status, item_stock_in_id := item_stock_in_id,
                            batch_order_details_id := batch_order_details_id, sales_details_id := sales_details_id,
                            created_at := created_at, updated_at := updated_at) ORDER BY id_seq) AS d
    FROM stock_draws WHERE batch_order_details_id IS NOT NULL GROUP BY batch_order_details_id
), lines AS (
    SELECT bl.batch_order_id,
           list(struct_pack(inventory_id := bl.inventory_id, quantity := bl.quantity,
                            batch_order_details_id := bl.batch_order_details_id,
                            items_stock_out := COALESCE(d.d, []),
                            inventory := struct_pack(complete_item_name := lb.complete_item_name))
                ORDER BY bl.id_seq) AS l
    FROM batch_lines bl
    LEFT JOIN draws d ON bl.batch_order_details_id = d.batch_order_details_id
    LEFT JOIN labels lb ON bl.inventory_id = lb.inventory_id
    GROUP BY bl.batch_order_id
)
SELECT printf('BO-%06d', b.id_seq) AS custom_id, b.id_seq, b.status, b.inventory_id,
       CASE WHEN p.inventory_id IS NOT NULL THEN struct_pack(complete_item_name := p.complete_item_name) END AS product,
       COALESCE(l.l, []) AS batch_order_details, b.overall_batch_cost, b.batch_order_id,
       CASE WHEN u.user_id IS NOT NULL THEN struct_pack(user_id := u.user_id, first_name := u.first_name,
                   middle_name := u.middle_name, last_name := u.last_name, full_name := u.full_name, role := u.role,
                   email := u.email, mobile_no := u.mobile_no, created_at := u.created_at,
                   updated_at := u.updated_at) END AS order_by,
       b.actual_date, b.actual_production_quantity, b.actual_estimated_cost_per_bottle, b.planned_date,
       b.planned_production_quantity, b.planned_estimated_cost_per_bottle, b.created_at
FROM batch_orders b
LEFT JOIN lines l ON b.batch_order_id = l.batch_order_id
LEFT JOIN labels p ON b.inventory_id = p.inventory_id
LEFT JOIN staff_users u ON b.order_by_user_id = u.user_id
