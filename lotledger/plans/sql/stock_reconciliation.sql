-- Items whose remaining stock from totals differs from the sum of their open-lot balances.
WITH ins AS (
    SELECT inventory_id, SUM(CAST(quantity AS DECIMAL(18,6))::DECIMAL(38,6)) AS iq,
           SUM(CAST(quantity AS DECIMAL(18,6))::DECIMAL(38,6) * CAST(cost AS DECIMAL(18,6))::DECIMAL(38,6)) AS ic
    FROM stock_lots GROUP BY inventory_id
), outs AS (
    SELECT l.inventory_id, SUM(CAST(d.quantity AS DECIMAL(18,6))::DECIMAL(38,6)) AS oq,
           SUM(CAST(d.quantity AS DECIMAL(18,6))::DECIMAL(38,6) * CAST(l.cost AS DECIMAL(18,6))::DECIMAL(38,6)) AS oc
    FROM stock_draws d JOIN stock_lots l ON d.item_stock_in_id = l.item_stock_in_id GROUP BY l.inventory_id
), drawn AS (
    SELECT item_stock_in_id, SUM(CAST(quantity AS DECIMAL(18,6))::DECIMAL(38,6)) AS drawn FROM stock_draws GROUP BY item_stock_in_id
), lots AS (
    SELECT l.inventory_id,
           COALESCE(SUM(CASE WHEN d.drawn IS NULL OR d.drawn <> CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6)
                             THEN CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6) - COALESCE(d.drawn, 0) END), 0) AS bq,
           COALESCE(SUM(CASE WHEN d.drawn IS NULL OR d.drawn <> CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6)
                             THEN CAST(l.cost AS DECIMAL(18,6))::DECIMAL(38,6) * (CAST(l.quantity AS DECIMAL(18,6))::DECIMAL(38,6) - COALESCE(d.drawn, 0)) END), 0) AS bc
    FROM stock_lots l LEFT JOIN drawn d ON l.item_stock_in_id = d.item_stock_in_id GROUP BY l.inventory_id
), a AS (
    SELECT ins.inventory_id, iq - COALESCE(oq, 0) AS aq, ic - COALESCE(oc, 0) AS ac
    FROM ins LEFT JOIN outs USING (inventory_id)
)
SELECT a.inventory_id, CAST(aq AS DOUBLE) AS total_remaining_quantity, CAST(bq AS DOUBLE) AS lots_remaining_quantity,
       CAST(ac AS DOUBLE) AS total_remaining_cost, CAST(bc AS DOUBLE) AS lots_remaining_cost
FROM a JOIN lots USING (inventory_id)
WHERE aq <> bq OR ac <> bc
