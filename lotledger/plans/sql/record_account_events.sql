-- Per known account with events: latest login, latest password change and distinct event count.
SELECT target_id AS user_id,
       max(CASE WHEN op = 'login' THEN ts END) AS last_login_at,
       max(CASE WHEN op = 'change_password' THEN ts END) AS last_change_password_at,
       COUNT(DISTINCT change_id) AS events
FROM change_requests
WHERE entity = 'account' AND target_id IN (SELECT user_id FROM staff_users)
GROUP BY target_id
