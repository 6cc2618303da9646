-- Each raw header, and why it is refused, if it is.
SELECT
    *,
    CASE
        WHEN NOT is_valid THEN 'invalid_value'
        WHEN row_id > min(row_id) OVER (PARTITION BY is_valid, sales_order_id) THEN 'duplicate_key'
    END AS reason
FROM typed_headers
WHERE table_name = 'raw_sales_order_header'
