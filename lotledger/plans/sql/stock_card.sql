WITH moves AS (
    SELECT 'in' AS kind, item_stock_in_id AS movement_id, inventory_id, created_at, id_seq,
           quantity::DECIMAL(18,6) AS moved, quantity::DECIMAL(19,6) * cost::DECIMAL(19,6) AS worth
    FROM stock_lots WHERE inventory_id IS NOT NULL
    UNION ALL
    SELECT 'out', d.item_stock_out_id, l.inventory_id, d.created_at, d.id_seq,
           -d.quantity::DECIMAL(18,6), -(d.quantity::DECIMAL(19,6) * l.cost::DECIMAL(19,6))
    FROM stock_draws d JOIN stock_lots l USING (item_stock_in_id) WHERE l.inventory_id IS NOT NULL
)
SELECT kind, movement_id, inventory_id, row_number() OVER card AS position, created_at, moved::DOUBLE AS quantity, worth::DOUBLE AS value,
       (sum(moved) OVER card)::DOUBLE AS balance_quantity, (sum(worth) OVER card)::DOUBLE AS balance_value
FROM moves
WINDOW card AS (PARTITION BY inventory_id ORDER BY created_at, kind, id_seq, movement_id ROWS UNBOUNDED PRECEDING)
