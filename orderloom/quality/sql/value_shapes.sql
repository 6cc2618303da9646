SELECT
    table_name,
    column_name,
    regexp_replace(regexp_replace(raw_value, '[0-9]', '9', 'g'), '[A-Za-z]+', 'A', 'g') AS shape,
    count(*) AS row_count,
    min(raw_value) AS example
FROM raw_cells
JOIN declared_columns USING (column_name)
WHERE type NOT IN ('text', 'boolean') AND raw_value IS NOT NULL
GROUP BY ALL
