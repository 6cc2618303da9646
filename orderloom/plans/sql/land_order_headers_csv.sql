SELECT
    file_id, record_no,
    fields[1] AS salesorderid, fields[2] AS orderdate, fields[3] AS shipdate,
    fields[4] AS onlineorderflag, fields[5] AS accountnumber, fields[6] AS customerid,
    fields[7] AS salespersonid, fields[8] AS freight
FROM landed_records
WHERE feed = 'sales_order_header'
