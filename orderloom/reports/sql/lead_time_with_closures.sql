SELECT
    sales_order_id,
    (count(*) FILTER (is_business_day))::INTEGER AS lead_time_in_business_days,
    (count(closure_date) FILTER (is_business_day))::INTEGER AS closed_days,
    lead_time_in_business_days - closed_days AS lead_time_in_working_days
FROM store_sales_order_header
LEFT JOIN order_calendar_days USING (sales_order_id)
LEFT JOIN (SELECT DISTINCT closure_date FROM closure_days) ON closure_date = calendar_date
GROUP BY sales_order_id
