-- Exact counts for every raw column.
SELECT
    table_name,
    column_name,
    count(row_id) AS row_count,
    count(row_id) - count(nullif(raw_value, '')) AS empty_count,
    count(DISTINCT nullif(raw_value, '')) AS distinct_count,
    max(length(raw_value))::INTEGER AS max_length
FROM raw_columns
LEFT JOIN raw_cells USING (table_name, column_name)
GROUP BY table_name, column_name
