WITH early_headers AS (
    SELECT h.*
    FROM header_outcomes h
    JOIN raw_sales_order_header ON source_row = row_id
    WHERE is_valid AND loaded_at < TIMESTAMP '2025-07-01'
    QUALIFY row_id = min(row_id) OVER (PARTITION BY sales_order_id)
), early_lines AS (
    SELECT l.*
    FROM line_outcomes l
    JOIN raw_sales_order_detail ON source_row = row_id
    WHERE is_valid AND loaded_at < TIMESTAMP '2025-07-01'
    QUALIFY row_id = min(row_id) OVER (PARTITION BY sales_order_detail_id)
), loads AS (
    SELECT order_date, NULL AS amount_after
    FROM early_lines
    JOIN early_headers USING (sales_order_id)
    SEMI JOIN store_products USING (product_id)
    WHERE abs((unit_price - unit_price_discount)::DECIMAL(24, 4) * order_qty) < 100000000
    UNION ALL
    SELECT order_date, total_line_extended_price FROM publish_orders
)
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) - count(amount_after) AS rows_before,
    count(amount_after) AS rows_after,
    coalesce(sum(amount_after), 0) AS revenue_after
FROM loads
GROUP BY order_month
