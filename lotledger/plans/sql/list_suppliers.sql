-- Every supplier with its SP- code, newest first.
SELECT supplier_id, id_seq, printf('SP-%06d', id_seq) AS custom_id, supplier_name, supplier_address,
       contact_name, contact_no, contact_email, created_at, updated_at
FROM suppliers ORDER BY id_seq DESC
