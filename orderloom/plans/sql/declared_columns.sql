-- The type of every raw column. A name that two feeds share has the same type in both.
SELECT *
FROM (VALUES
    ('salesorderid', 1, 'bigint', NULL, false),
    ('salesorderdetailid', 2, 'bigint', NULL, false),
    ('orderqty', 3, 'int', NULL, false),
    ('productid', 4, 'bigint', NULL, false),
    ('unitprice', 5, 'decimal(10,4)', NULL, false),
    ('unitpricediscount', 6, 'decimal(5,4)', NULL, false),
    ('productdesc', 7, 'text', 50, false),
    ('productnumber', 8, 'text', 15, false),
    ('makeflag', 9, 'boolean', NULL, false),
    ('color', 10, 'text', 50, true),
    ('safetystocklevel', 11, 'int', NULL, false),
    ('reorderpoint', 12, 'int', NULL, false),
    ('standardcost', 13, 'decimal(10,4)', NULL, false),
    ('listprice', 14, 'decimal(10,4)', NULL, false),
    ('size', 15, 'text', 5, true),
    ('sizeunitmeasurecode', 16, 'text', 5, true),
    ('weight', 17, 'decimal(8,2)', NULL, true),
    ('weightunitmeasurecode', 18, 'text', 5, true),
    ('productcategoryname', 19, 'text', 50, true),
    ('productsubcategoryname', 20, 'text', 50, false),
    ('orderdate', 21, 'date', NULL, false),
    ('shipdate', 22, 'date', NULL, false),
    ('onlineorderflag', 23, 'boolean', NULL, false),
    ('accountnumber', 24, 'text', 20, false),
    ('customerid', 25, 'bigint', NULL, false),
    ('salespersonid', 26, 'bigint', NULL, true),
    ('freight', 27, 'decimal(10,4)', NULL, false)
) AS declared (column_name, file_order, type, width, optional)
