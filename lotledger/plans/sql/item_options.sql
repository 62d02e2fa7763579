-- Value and label pairs of every catalogue item.
SELECT i.inventory_id AS value, rtrim(rtrim(CAST(CAST(i.item_measurement AS DECIMAL(38,15)) AS VARCHAR), '0'), '.') || i.item_measurement_type || ' ' || i.item_name AS label FROM catalog_items i
