SELECT table_name, count(DISTINCT row_id) AS row_count
FROM raw_columns
LEFT JOIN raw_cells USING (table_name, column_name)
GROUP BY table_name
