-- Value and label pairs of every supplier.
SELECT supplier_id AS value, supplier_name AS label, contact_no FROM suppliers
