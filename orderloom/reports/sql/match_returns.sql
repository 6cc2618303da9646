SELECT
    r.sales_order_detail_id AS return_detail_id,
    r.customer_id,
    r.product_id,
    p.sales_order_detail_id AS purchase_detail_id,
    (r.order_date - p.order_date)::INTEGER AS days_since_purchase,
    (r.unit_price - p.unit_price)::DECIMAL(11, 4) AS price_difference
FROM (SELECT * FROM publish_orders WHERE order_qty < 0) r
LEFT JOIN (SELECT * FROM publish_orders WHERE order_qty > 0) p
    ON p.customer_id = r.customer_id
    AND p.product_id = r.product_id
    AND p.sales_order_id <> r.sales_order_id
    AND p.order_date < r.order_date
QUALIFY row_number() OVER (
    PARTITION BY r.sales_order_detail_id ORDER BY p.order_date DESC, p.sales_order_detail_id DESC
) = 1
