SELECT
    file_id, record_no,
    fields[1] AS salesorderid, fields[2] AS salesorderdetailid, fields[3] AS orderqty,
    fields[4] AS productid, fields[5] AS unitprice, fields[6] AS unitpricediscount
FROM landed_records
WHERE feed = 'sales_order_detail'
