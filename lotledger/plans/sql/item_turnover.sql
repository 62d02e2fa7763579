WITH moves AS (
    SELECT inventory_id, date_trunc('month', created_at)::DATE AS month, quantity::DECIMAL(18,6) AS received, 0::DECIMAL(18,6) AS drawn FROM stock_lots
    UNION ALL
    SELECT l.inventory_id, date_trunc('month', d.created_at)::DATE, 0, d.quantity::DECIMAL(18,6)
    FROM stock_draws d JOIN stock_lots l USING (item_stock_in_id)
), known AS (SELECT * FROM moves WHERE inventory_id IS NOT NULL AND month IS NOT NULL),
grid AS (
    SELECT inventory_id, unnest(generate_series(min(month)::TIMESTAMP, (SELECT max(month) FROM known)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month
    FROM known GROUP BY inventory_id
), balances AS (
    SELECT g.inventory_id, g.month,
           coalesce((SELECT sum(received - drawn) FROM known k WHERE k.inventory_id = g.inventory_id AND k.month < g.month), 0) AS opening,
           coalesce((SELECT sum(received - drawn) FROM known k WHERE k.inventory_id = g.inventory_id AND k.month <= g.month), 0) AS closing,
           coalesce((SELECT sum(drawn) FROM known k WHERE k.inventory_id = g.inventory_id AND k.month = g.month), 0) AS drawn
    FROM grid g
)
SELECT inventory_id, month, opening::DOUBLE AS opening_quantity, closing::DOUBLE AS closing_quantity, drawn::DOUBLE AS drawn_quantity,
       (opening + closing)::DOUBLE / 2 AS average_quantity,
       CASE WHEN opening + closing > 0 THEN drawn::DOUBLE / ((opening + closing)::DOUBLE / 2) END AS turnover
FROM balances
