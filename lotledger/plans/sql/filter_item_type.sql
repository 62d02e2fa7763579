-- Catalogue items with no type given: every row.
SELECT inventory_id, item_type FROM catalog_items
