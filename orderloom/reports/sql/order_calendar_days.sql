SELECT
    sales_order_id,
    calendar_date,
    dayofweek(calendar_date)::INTEGER AS day_of_week,
    isodow(calendar_date) <= 5 AS is_business_day,
    (sum((isodow(calendar_date) <= 5)::INTEGER)
        OVER (PARTITION BY sales_order_id ORDER BY calendar_date))::INTEGER AS business_days_so_far
FROM (
    SELECT sales_order_id,
        order_date + unnest(range(ship_date - order_date + 1))::INTEGER AS calendar_date
    FROM store_sales_order_header
)
