SELECT
    h.sales_order_id,
    h.order_date,
    h.customer_id,
    count(l.sales_order_detail_id) AS line_count,
    coalesce(sum(l.order_qty), 0)::BIGINT AS net_units,
    coalesce(sum(l.total_line_extended_price), 0) AS subtotal,
    h.freight,
    subtotal + h.freight AS total_due
FROM store_sales_order_header h
LEFT JOIN publish_orders l USING (sales_order_id)
GROUP BY h.sales_order_id, h.order_date, h.customer_id, h.freight
