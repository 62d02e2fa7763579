-- Every purchase order with code, supplier, ordering user, and its lines with totals and item labels.
WITH lines AS (
    SELECT pl.purchase_order_id,
           list(struct_pack(purchase_order_details_id := pl.purchase_order_details_id,
                            inventory_id := pl.inventory_id, quantity := pl.quantity, cost := pl.cost,
                            total_cost := pl.quantity * pl.cost,
                            complete_item_name := rtrim(rtrim(CAST(CAST(i.item_measurement AS DECIMAL(38,15)) AS VARCHAR), '0'), '.') || i.item_measurement_type || ' ' || i.item_name) ORDER BY pl.id_seq) AS details
    FROM purchase_lines pl LEFT JOIN catalog_items i ON pl.inventory_id = i.inventory_id
    GROUP BY pl.purchase_order_id
)
SELECT po.purchase_order_id, printf('PO-%06d', po.id_seq) AS custom_id, po.id_seq, po.status,
       CASE WHEN s.supplier_id IS NOT NULL THEN struct_pack(contact_name := s.contact_name, contact_no := s.contact_no,
                   supplier_id := s.supplier_id, supplier_name := s.supplier_name) END AS supplier,
       COALESCE(l.details, []) AS purchase_order_details, po.overall_purchase_cost,
       CASE WHEN u.user_id IS NOT NULL THEN struct_pack(user_id := u.user_id, first_name := u.first_name,
                   middle_name := u.middle_name, last_name := u.last_name, full_name := u.full_name, role := u.role,
                   email := u.email, mobile_no := u.mobile_no, created_at := u.created_at,
                   updated_at := u.updated_at) END AS order_by,
       po.order_date, po.created_at
FROM purchase_orders po
LEFT JOIN lines l ON po.purchase_order_id = l.purchase_order_id
LEFT JOIN suppliers s ON po.supplier_id = s.supplier_id
LEFT JOIN staff_users u ON po.order_by_user_id = u.user_id
