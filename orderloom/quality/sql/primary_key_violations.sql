SELECT table_name, plain::BIGINT AS key_value, count(*) AS row_count
FROM (
    SELECT DISTINCT table_name, raw_value, plain, if(table_name = 'raw_products', 0, row_id)
    FROM checked_cells
    WHERE table_name || '.' || column_name IN (
        'raw_products.productid',
        'raw_sales_order_header.salesorderid',
        'raw_sales_order_detail.salesorderdetailid'
    )
)
GROUP BY table_name, key_value
HAVING row_count > 1 OR key_value IS NULL
