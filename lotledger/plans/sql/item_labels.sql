-- Printable label of every catalogue item: measurement without trailing zeros, unit, space, name.
SELECT i.inventory_id, rtrim(rtrim(CAST(CAST(i.item_measurement AS DECIMAL(38,15)) AS VARCHAR), '0'), '.') || i.item_measurement_type || ' ' || i.item_name AS complete_item_name FROM catalog_items i
