WITH counts (step, table_name, rows_in, rows_considered, row_count) AS (
    SELECT 1, 'store_products', (SELECT count(*) FROM raw_products), count(*),
        (SELECT count(*) FROM store_products)
    FROM product_outcomes
    UNION ALL
    SELECT 2, 'store_sales_order_header', count(*), count(*),
        (SELECT count(*) FROM store_sales_order_header)
    FROM raw_sales_order_header
    UNION ALL
    SELECT 3, 'store_sales_order_detail', count(*), count(*),
        (SELECT count(*) FROM store_sales_order_detail)
    FROM raw_sales_order_detail
    UNION ALL
    SELECT 4, 'publish_product', count(*), count(*), (SELECT count(*) FROM publish_product)
    FROM store_products
    UNION ALL
    SELECT 5, 'publish_orders', count(*), count(*), (SELECT count(*) FROM publish_orders)
    FROM store_sales_order_detail
)
SELECT
    step,
    table_name,
    rows_in,
    rows_in - rows_considered AS rows_superseded,
    rows_considered - row_count AS rows_quarantined,
    row_count
FROM counts
