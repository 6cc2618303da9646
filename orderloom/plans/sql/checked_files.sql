-- Each delivered file with its verdict.
WITH patterns AS (
    SELECT
        file_id,
        feed,
        regexp_replace(coalesce(content, ''), '^\x{FEFF}', '') AS body,
        '(?:"(?:[^"]|"")*"|[^",\r\n]*)' AS field,
        CASE feed
            WHEN 'products' THEN 15
            WHEN 'sales_order_header' THEN 8
            WHEN 'sales_order_detail' THEN 6
        END AS width
    FROM csv_files
)
SELECT
    *,
    CASE
        WHEN width IS NULL THEN 'unknown_feed'
        WHEN regexp_full_match(
            body,
            field || '(?:,' || field || ')*'
            || '(?:\r?\n' || field || repeat(',' || field, width - 1) || ')*(?:\r?\n)?'
        ) THEN 'landed'
        ELSE 'malformed'
    END AS status
FROM patterns
