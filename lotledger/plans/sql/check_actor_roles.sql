-- Every distinct non-account change, allowed when its actor is a known admin or superadmin.
SELECT DISTINCT c.change_id, c.actor_user_id,
       c.actor_user_id IN (SELECT user_id FROM staff_users WHERE role IN ('admin', 'superadmin')) AS allowed
FROM change_requests c
WHERE c.entity <> 'account'
