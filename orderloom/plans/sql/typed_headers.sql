-- Header rows and header changes, typed.
SELECT
    table_name,
    row_id,
    is_valid,
    plain['salesorderid']::BIGINT AS sales_order_id,
    plain['orderdate']::DATE AS order_date,
    plain['shipdate']::DATE AS ship_date,
    plain['onlineorderflag']::BOOLEAN AS online_order_flag,
    plain['accountnumber'] AS account_number,
    plain['customerid']::BIGINT AS customer_id,
    plain['salespersonid']::BIGINT AS sales_person_id,
    plain['freight']::DECIMAL(10, 4) AS freight
FROM checked_rows
WHERE table_name IN ('raw_sales_order_header', 'raw_header_changes')
