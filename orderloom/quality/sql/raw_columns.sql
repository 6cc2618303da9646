-- The names of all business columns, also of tables without rows.
SELECT 'raw_products' AS table_name, unnest([
    'productid', 'productdesc', 'productnumber', 'makeflag', 'color', 'safetystocklevel',
    'reorderpoint', 'standardcost', 'listprice', 'size', 'sizeunitmeasurecode', 'weight',
    'weightunitmeasurecode', 'productcategoryname', 'productsubcategoryname'
]) AS column_name
UNION ALL
SELECT 'raw_sales_order_header', unnest([
    'salesorderid', 'orderdate', 'shipdate', 'onlineorderflag', 'accountnumber', 'customerid',
    'salespersonid', 'freight'
])
UNION ALL
SELECT 'raw_sales_order_detail', unnest([
    'salesorderid', 'salesorderdetailid', 'orderqty', 'productid', 'unitprice', 'unitpricediscount'
])
