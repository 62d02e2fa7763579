-- Catalogue items with an empty search term: every row.
SELECT inventory_id, item_name, item_type FROM catalog_items
