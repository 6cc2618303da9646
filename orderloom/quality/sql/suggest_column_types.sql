WITH tested AS (
    SELECT
        table_name,
        column_name,
        count(row_id) FILTER (coalesce(trim(raw_value, ' '), '') = '') AS blank_count,
        count(*) FILTER (trim(raw_value, ' ') <> '') AS filled,
        count(*) FILTER (
            regexp_full_match(lower(bare), 't|tr|tru|true|y|ye|yes|on|1')
            OR regexp_full_match(lower(bare), 'f|fa|fal|fals|false|n|no|of|off|0')
        ) AS booleans,
        count(try_cast(bare AS BIGINT)) FILTER (regexp_full_match(bare, '[+-]?\d+')) AS bigints,
        count(try_cast(bare AS DECIMAL(38, 4))) FILTER (
            regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        ) AS decimals,
        count(try_cast(bare AS DATE)) FILTER (
            regexp_full_match(bare, '\d{4}-\d\d-\d\d') AND bare >= '0001'
        ) AS dates
    FROM raw_columns
    LEFT JOIN (
        SELECT *, regexp_replace(raw_value, '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS bare FROM raw_cells
    ) USING (table_name, column_name)
    GROUP BY table_name, column_name
)
SELECT
    table_name,
    column_name,
    CASE
        WHEN filled = 0 THEN 'string'
        WHEN booleans >= 0.95 * filled THEN 'boolean'
        WHEN bigints >= 0.95 * filled THEN 'bigint'
        WHEN decimals >= 0.95 * filled THEN 'decimal'
        WHEN dates >= 0.95 * filled THEN 'date'
        ELSE 'string'
    END AS suggested_type,
    blank_count > 0 AS is_nullable,
    blank_count,
    filled - CASE suggested_type
        WHEN 'boolean' THEN booleans
        WHEN 'bigint' THEN bigints
        WHEN 'decimal' THEN decimals
        WHEN 'date' THEN dates
        ELSE filled
    END AS misfit_count
FROM tested
