-- Line rows and line changes, typed.
SELECT
    table_name,
    row_id,
    is_valid,
    plain['salesorderid']::BIGINT AS sales_order_id,
    plain['salesorderdetailid']::BIGINT AS sales_order_detail_id,
    plain['orderqty']::INTEGER AS order_qty,
    plain['productid']::BIGINT AS product_id,
    plain['unitprice']::DECIMAL(10, 4) AS unit_price,
    plain['unitpricediscount']::DECIMAL(5, 4) AS unit_price_discount
FROM checked_rows
WHERE table_name IN ('raw_sales_order_detail', 'raw_detail_changes')
