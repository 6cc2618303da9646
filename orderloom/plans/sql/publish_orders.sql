SELECT
    l.sales_order_detail_id,
    l.* EXCLUDE (sales_order_detail_id),
    h.* EXCLUDE (sales_order_id, freight),
    h.freight AS total_order_freight,
    t.lead_time_in_business_days,
    try_cast((l.unit_price - l.unit_price_discount)::DECIMAL(24, 4) * l.order_qty AS DECIMAL(12, 4))
        AS total_line_extended_price
FROM store_sales_order_detail l
JOIN store_sales_order_header h USING (sales_order_id)
JOIN lead_times t USING (order_date, ship_date)
WHERE total_line_extended_price IS NOT NULL
