SELECT table_name, column_name, raw_value AS key_value, count(*) AS occurrences
FROM raw_cells
WHERE raw_value <> ''
    AND table_name || '.' || column_name IN (
        'raw_products.productid',
        'raw_sales_order_header.salesorderid',
        'raw_sales_order_header.salespersonid',
        'raw_sales_order_detail.salesorderdetailid'
    )
GROUP BY ALL
HAVING occurrences > 1
