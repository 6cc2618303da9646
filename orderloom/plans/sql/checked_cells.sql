-- Every value after cleaning, and in the plain spelling of its type if it converts or fits.
WITH tidied AS (
    SELECT
        *,
        CASE
            WHEN column_name = 'orderdate' AND length(trim(raw_value, ' ')) = 7
                THEN trim(raw_value, ' ') || '-01'
            WHEN optional THEN nullif(trim(raw_value, ' '), '')
            ELSE raw_value
        END AS cleaned,
        regexp_replace(cleaned, '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS bare
    FROM (SELECT * FROM raw_cells UNION ALL SELECT * FROM change_cells)
    JOIN declared_columns USING (column_name)
)
SELECT
    *,
    CASE
        WHEN type = 'text' THEN
            CASE WHEN length(rtrim(cleaned, ' ')) <= width THEN left(cleaned, width) END
        WHEN type = 'boolean' THEN
            CASE
                WHEN lower(bare) IN ('t', 'tr', 'tru', 'true', 'y', 'ye', 'yes', 'on', '1')
                    THEN 'true'
                WHEN lower(bare) IN ('f', 'fa', 'fal', 'fals', 'false', 'n', 'no', 'of', 'off', '0')
                    THEN 'false'
            END
        WHEN type = 'date' THEN
            CASE
                WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') AND bare >= '0001'
                    THEN try_cast(bare AS DATE)::VARCHAR
            END
        WHEN type IN ('int', 'bigint') AND NOT regexp_full_match(bare, '[+-]?\d+') THEN NULL
        WHEN NOT regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN NULL
        WHEN type = 'int' THEN try_cast(bare AS INTEGER)::VARCHAR
        WHEN type = 'bigint' THEN try_cast(bare AS BIGINT)::VARCHAR
        WHEN type = 'decimal(10,4)' THEN try_cast(bare AS DECIMAL(10, 4))::VARCHAR
        WHEN type = 'decimal(8,2)' THEN try_cast(bare AS DECIMAL(8, 2))::VARCHAR
        WHEN type = 'decimal(5,4)' THEN try_cast(bare AS DECIMAL(5, 4))::VARCHAR
    END AS plain,
    plain IS NULL AND (cleaned IS NOT NULL OR NOT optional) AS is_fault
FROM tidied
