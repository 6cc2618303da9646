-- The records of the sound files as lists of values, numbered in load order.
WITH split AS (
    SELECT file_id, feed, field,
        regexp_extract_all('header' || body, '(?:"[^"]*"|[^"\r\n])+') AS texts
    FROM checked_files
    WHERE status = 'landed'
), numbered AS (
    SELECT file_id, feed, field, unnest(texts) AS text,
        generate_subscripts(texts, 1) - 1 AS record_no
    FROM split
)
SELECT
    file_id,
    feed,
    record_no::BIGINT AS record_no,
    row_number() OVER (ORDER BY file_id, record_no) AS source_row,
    [
        if(starts_with(value, '"'), replace(value[2:-2], '""', '"'), nullif(value, ''))
        FOR value IN regexp_extract_all(',' || text, ',(' || field || ')', 1)
    ] AS fields
FROM numbered
WHERE record_no > 0
