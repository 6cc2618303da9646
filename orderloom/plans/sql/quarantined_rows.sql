SELECT table_name, row_id AS source_row, reason, column_name, raw_value
FROM (
    SELECT table_name, row_id, reason FROM product_outcomes
    UNION ALL SELECT table_name, row_id, reason FROM header_outcomes
    UNION ALL SELECT table_name, row_id, reason FROM line_outcomes
)
JOIN checked_rows USING (table_name, row_id)
WHERE reason IS NOT NULL
