-- Per batch: inputs drawn at lot cost, beside its planned and entered costs.
WITH dc AS (
    SELECT bl.batch_order_id, COUNT(*) AS n,
           SUM(CAST(d.quantity AS DECIMAL(18,6))::DECIMAL(38,6) * CAST(l.cost AS DECIMAL(18,6))::DECIMAL(38,6)) AS cost
    FROM stock_draws d
    JOIN batch_lines bl ON d.batch_order_details_id = bl.batch_order_details_id
    LEFT JOIN stock_lots l ON d.item_stock_in_id = l.item_stock_in_id
    GROUP BY bl.batch_order_id
)
SELECT b.batch_order_id, b.status, COALESCE(dc.n, 0) AS draw_count,
       CAST(COALESCE(dc.cost, 0) AS DOUBLE) AS drawn_cost,
       CAST(CAST(b.planned_production_quantity AS DECIMAL(18,6))::DECIMAL(38,6) * CAST(b.planned_estimated_cost_per_bottle AS DECIMAL(18,6))::DECIMAL(38,6) AS DOUBLE) AS planned_cost,
       b.overall_batch_cost,
       CASE WHEN b.actual_production_quantity IS NOT NULL AND b.actual_production_quantity <> 0
            THEN CAST(COALESCE(dc.cost, 0) AS DOUBLE) / b.actual_production_quantity END AS unit_input_cost
FROM batch_orders b LEFT JOIN dc ON b.batch_order_id = dc.batch_order_id
