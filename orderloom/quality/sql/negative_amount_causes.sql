SELECT
    CASE
        WHEN order_qty = -1 THEN 'single_return'
        WHEN order_qty < 0 THEN 'larger_return'
        WHEN unit_price < 0 THEN 'negative_price'
        ELSE 'discount_above_price'
    END AS cause,
    count(*) AS line_count,
    count(DISTINCT sales_order_id) AS order_count,
    sum(total_line_extended_price) AS amount
FROM publish_orders
WHERE total_line_extended_price < 0
GROUP BY cause
