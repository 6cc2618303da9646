SELECT * EXCLUDE (table_name, row_id, is_valid, reason)
FROM line_outcomes
WHERE reason IS NULL OR reason = 'amount_overflow'
