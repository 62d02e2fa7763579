-- The supplier id, name and contact number of every supplier.
SELECT supplier_id, supplier_name, contact_no FROM suppliers
