SELECT * EXCLUDE (table_name, row_id, is_valid, reason)
FROM header_outcomes
WHERE reason IS NULL
