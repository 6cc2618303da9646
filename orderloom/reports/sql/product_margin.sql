SELECT
    p.product_id,
    p.product_category_name,
    coalesce(sum(l.order_qty), 0)::BIGINT AS net_units,
    coalesce(sum(l.total_line_extended_price), 0) AS revenue,
    coalesce(sum(p.standard_cost::DECIMAL(24, 4) * l.order_qty), 0) AS total_cost,
    revenue - total_cost AS margin,
    CASE WHEN revenue > 0 THEN margin::DOUBLE / revenue::DOUBLE END AS margin_rate,
    max(l.order_date) AS last_order_date
FROM publish_product p
LEFT JOIN publish_orders l USING (product_id)
GROUP BY p.product_id, p.product_category_name
