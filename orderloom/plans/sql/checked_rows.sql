-- Each raw row or change with its converted values by column name, and its first fault.
SELECT
    table_name,
    row_id,
    map_from_entries(list((column_name, plain))) AS plain,
    first(column_name ORDER BY file_order) FILTER (is_fault) AS column_name,
    first(raw_value ORDER BY file_order) FILTER (is_fault) AS raw_value,
    NOT bool_or(is_fault) AS is_valid
FROM checked_cells
GROUP BY table_name, row_id
