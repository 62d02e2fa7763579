-- Full names rebuilt from first, middle and last name, skipping null or blank parts.
SELECT user_id,
       array_to_string(list_filter([first_name, middle_name, last_name], lambda x: x IS NOT NULL AND trim(x) <> ''), ' ') AS full_name,
       COALESCE(full_name = array_to_string(list_filter([first_name, middle_name, last_name], lambda x: x IS NOT NULL AND trim(x) <> ''), ' '), false) AS stored_matches
FROM staff_users
