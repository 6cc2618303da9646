SELECT
    window_start,
    online_order_flag,
    count(*) AS order_count,
    avg(lead_time_in_business_days) AS avg_lead_time_in_business_days,
    count(*) FILTER (loaded_at::DATE - ship_date > 3) AS late_count
FROM (
    SELECT *, ship_date - unnest(range(28))::INTEGER AS window_start
    FROM header_outcomes
    JOIN (SELECT source_row AS row_id, loaded_at FROM raw_sales_order_header) USING (row_id)
    JOIN lead_times USING (order_date, ship_date)
    WHERE reason IS NULL
)
WHERE isodow(window_start) = 1
GROUP BY ALL
