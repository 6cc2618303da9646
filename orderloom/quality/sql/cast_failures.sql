SELECT table_name, column_name, raw_value, count(*) AS row_count, plain IS NOT NULL AS is_repairable
FROM checked_cells
JOIN raw_columns USING (table_name, column_name)
WHERE type <> 'text'
    AND cleaned IS NOT NULL
    AND (plain IS NULL OR column_name = 'orderdate' AND length(trim(raw_value, ' ')) = 7)
GROUP BY ALL
