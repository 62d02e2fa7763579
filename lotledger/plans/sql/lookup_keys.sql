-- Sales named by edit and delete requests: whether each exists, with its status and number.
WITH req AS (
    SELECT DISTINCT target_id AS key FROM change_requests
    WHERE entity = 'sale' AND op IN ('patch', 'delete') AND target_id IS NOT NULL
), hit AS (
    SELECT sales_id, any_value(status) AS status, any_value(id_seq) AS id_seq FROM sale_orders GROUP BY sales_id
)
SELECT req.key, hit.sales_id IS NOT NULL AS found, hit.status, hit.id_seq
FROM req LEFT JOIN hit ON req.key = hit.sales_id
