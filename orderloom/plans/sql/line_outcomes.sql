-- Each raw line, and why it does not reach the fact, if it does not.
SELECT
    *,
    CASE
        WHEN NOT is_valid THEN 'invalid_value'
        WHEN row_id > min(row_id) OVER (PARTITION BY is_valid, sales_order_detail_id)
            THEN 'duplicate_key'
        WHEN sales_order_id NOT IN (SELECT sales_order_id FROM store_sales_order_header)
            THEN 'missing_order'
        WHEN product_id NOT IN (SELECT product_id FROM store_products) THEN 'missing_product'
        WHEN abs((unit_price - unit_price_discount)::DECIMAL(24, 4) * order_qty) >= 100000000
            THEN 'amount_overflow'
    END AS reason
FROM typed_lines
WHERE table_name = 'raw_sales_order_detail'
