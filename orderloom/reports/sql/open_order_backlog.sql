WITH spans AS (
    SELECT h.order_date, h.ship_date, t.subtotal
    FROM store_sales_order_header h
    JOIN order_totals t USING (sales_order_id)
    WHERE h.ship_date >= h.order_date
), calendar AS (
    SELECT min(order_date) + unnest(range(max(ship_date) - min(order_date) + 1))::INTEGER
        AS calendar_date
    FROM spans
)
SELECT
    calendar_date,
    count(*) FILTER (order_date = calendar_date) AS orders_placed,
    count(*) FILTER (ship_date = calendar_date) AS orders_shipped,
    count(*) FILTER (ship_date > calendar_date) AS open_orders,
    coalesce(sum(subtotal) FILTER (ship_date > calendar_date), 0) AS open_revenue
FROM calendar
LEFT JOIN spans ON calendar_date BETWEEN order_date AND ship_date
GROUP BY calendar_date
