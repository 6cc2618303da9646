-- The chosen row of each product id as written, and why it is refused, if it is.
WITH chosen AS (
    SELECT coalesce(
        min(source_row) FILTER (trim(productcategoryname, ' ') <> ''), min(source_row)
    ) AS row_id
    FROM raw_products
    GROUP BY productid
)
SELECT
    p.*,
    CASE
        WHEN NOT is_valid THEN 'invalid_value'
        WHEN row_id > min(row_id) OVER (PARTITION BY is_valid, product_id) THEN 'duplicate_key'
    END AS reason
FROM typed_products p
JOIN chosen USING (row_id)
WHERE table_name = 'raw_products'
