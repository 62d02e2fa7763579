-- Purchase orders with no day bounds given: every row.
SELECT purchase_order_id, created_at FROM purchase_orders
