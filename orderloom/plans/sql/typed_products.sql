-- Product rows and product changes, typed and with the jerseys corrected.
SELECT
    table_name,
    row_id,
    is_valid,
    plain['productid']::BIGINT AS product_id,
    plain['productdesc'] AS product_desc,
    plain['productnumber'] AS product_number,
    plain['makeflag']::BOOLEAN AS make_flag,
    plain['color'] AS color,
    plain['safetystocklevel']::INTEGER AS safety_stock_level,
    plain['reorderpoint']::INTEGER AS reorder_point,
    plain['standardcost']::DECIMAL(10, 4) AS standard_cost,
    plain['listprice']::DECIMAL(10, 4) AS list_price,
    plain['size'] AS size,
    plain['sizeunitmeasurecode'] AS size_unit_measure_code,
    plain['weight']::DECIMAL(8, 2) AS weight,
    plain['weightunitmeasurecode'] AS weight_unit_measure_code,
    plain['productcategoryname'] AS product_category_name,
    CASE
        WHEN plain['productsubcategoryname'] = 'Shirt'
            AND (product_id BETWEEN 713 AND 716 OR product_id BETWEEN 881 AND 884) THEN 'Jerseys'
        ELSE plain['productsubcategoryname']
    END AS product_sub_category_name
FROM checked_rows
WHERE table_name IN ('raw_products', 'raw_product_changes')
