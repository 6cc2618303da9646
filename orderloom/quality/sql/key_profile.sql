SELECT
    * REPLACE (
        if(row_count = 0, NULL, empty_count) AS empty_count, nullif(max_length, 0) AS max_length
    ),
    distinct_count = row_count AS is_candidate_key
FROM column_profile
WHERE column_name IN ('productid', 'salesorderid', 'salesorderdetailid')
