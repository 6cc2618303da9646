SELECT
    table_name,
    row_id AS source_row,
    column_name,
    width AS allowed_length,
    length(if(optional, trim(raw_value, ' '), rtrim(raw_value, ' ')))::INTEGER AS actual_length
FROM raw_cells
JOIN declared_columns USING (column_name)
WHERE actual_length > width
