-- The published lines of each order month, and in how many months they were loaded.
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(DISTINCT date_trunc('month', loaded_at)) AS load_months,
    count(*) AS row_count,
    sum(total_line_extended_price) AS revenue
FROM publish_orders
JOIN line_outcomes USING (sales_order_detail_id)
JOIN raw_sales_order_detail ON source_row = row_id
WHERE reason IS NULL
GROUP BY order_month
