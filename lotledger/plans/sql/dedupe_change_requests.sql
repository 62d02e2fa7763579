-- One row per distinct change with its delivery count and its place in (ts, change_id) order.
SELECT change_id, actor_user_id, ts, entity, op, target_id, CAST(COUNT(*) AS INTEGER) AS copies,
       ROW_NUMBER() OVER (ORDER BY ts, change_id) AS apply_rank
FROM change_requests
GROUP BY change_id, actor_user_id, ts, entity, op, target_id
