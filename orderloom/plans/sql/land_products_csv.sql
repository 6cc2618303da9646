SELECT
    file_id, record_no,
    fields[1] AS productid, fields[2] AS productdesc, fields[3] AS productnumber,
    fields[4] AS makeflag, fields[5] AS color, fields[6] AS safetystocklevel,
    fields[7] AS reorderpoint, fields[8] AS standardcost, fields[9] AS listprice,
    fields[10] AS size, fields[11] AS sizeunitmeasurecode, fields[12] AS weight,
    fields[13] AS weightunitmeasurecode, fields[14] AS productcategoryname,
    fields[15] AS productsubcategoryname
FROM landed_records
WHERE feed = 'products'
