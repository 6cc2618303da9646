SELECT table_name, row_id AS source_row, column_name
FROM raw_cells
JOIN declared_columns USING (column_name)
WHERE raw_value IS NULL AND NOT optional
