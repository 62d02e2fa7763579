WITH priced AS (
    SELECT d.sales_details_id, d.sales_id, d.inventory_id, o.sales_date, o.status, d.quantity, d.amount,
           (SELECT max(row(l.created_at, l.id_seq, l.item_stock_in_id)) FROM stock_lots l
            WHERE l.inventory_id = d.inventory_id AND l.created_at <= o.sales_date) AS latest
    FROM sale_details d JOIN sale_orders o USING (sales_id)
)
SELECT p.sales_details_id, p.sales_id, p.inventory_id, p.sales_date, p.status, p.quantity, p.amount, l.item_stock_in_id, l.cost AS unit_cost,
       (p.quantity::DECIMAL(19,6) * (l.cost::DECIMAL(18,6) - p.amount::DECIMAL(18,6)))::DOUBLE AS loss
FROM priced p JOIN stock_lots l ON l.item_stock_in_id = p.latest[3]
WHERE p.amount < l.cost
