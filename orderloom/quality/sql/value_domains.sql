SELECT table_name, column_name, raw_value, count(*) AS row_count
FROM raw_cells
WHERE column_name IN (
    'productcategoryname', 'makeflag', 'orderdate', 'onlineorderflag', 'unitpricediscount'
)
GROUP BY ALL
