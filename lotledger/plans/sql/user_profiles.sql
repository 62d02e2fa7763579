-- Every staff account with its latest login and latest password change.
WITH ev AS (
    SELECT target_id AS user_id,
           max(CASE WHEN op = 'login' THEN ts END) AS last_login_at,
           max(CASE WHEN op = 'change_password' THEN ts END) AS last_change_password_at
    FROM change_requests WHERE entity = 'account' GROUP BY target_id
)
SELECT u.*, ev.last_login_at, ev.last_change_password_at
FROM staff_users u LEFT JOIN ev ON u.user_id = ev.user_id
