-- Open lots of every item, oldest first per item, with their rank within the item.
WITH drawn AS (
    SELECT item_stock_in_id, SUM(CAST(quantity AS DECIMAL(18,6))::DECIMAL(38,6)) AS drawn
    FROM stock_draws GROUP BY item_stock_in_id
), b AS (
    SELECT l.inventory_id, l.item_stock_in_id, l.id_seq, l.cost,
           CAST(CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6) - COALESCE(d.drawn, 0) AS DOUBLE) AS remaining_quantity,
           CAST(CAST(l.cost AS DECIMAL(18,6))::DECIMAL(38,6) * (CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6) - COALESCE(d.drawn, 0)) AS DOUBLE) AS total_cost
    FROM stock_lots l LEFT JOIN drawn d ON l.item_stock_in_id = d.item_stock_in_id
    WHERE d.drawn IS NULL OR d.drawn <> CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6)
)
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY inventory_id ORDER BY id_seq, item_stock_in_id) AS INTEGER) AS rank_in_item
FROM b ORDER BY inventory_id, id_seq
