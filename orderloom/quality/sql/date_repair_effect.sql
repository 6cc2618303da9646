SELECT
    year(order_date)::INTEGER AS year,
    length(trim(orderdate, ' ')) = 7 AS was_repaired,
    count(*) AS order_count,
    count(*) FILTER (ship_date < order_date) AS reversed_count,
    avg(lead_time_in_business_days) AS avg_lead_time_in_business_days
FROM header_outcomes
JOIN raw_sales_order_header ON source_row = row_id
JOIN lead_times USING (order_date, ship_date)
WHERE reason IS NULL
GROUP BY ALL
