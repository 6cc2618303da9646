SELECT
    year(l.order_date)::INTEGER AS year,
    v.color,
    count(*) AS line_count,
    sum(l.total_line_extended_price) AS revenue
FROM publish_orders l
LEFT JOIN product_history v
    ON v.product_id = l.product_id
    AND coalesce(v.valid_from <= l.order_date::TIMESTAMP, true)
    AND coalesce(v.valid_to > l.order_date::TIMESTAMP, true)
GROUP BY ALL
