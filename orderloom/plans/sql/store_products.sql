SELECT * EXCLUDE (table_name, row_id, is_valid, reason)
FROM product_outcomes
WHERE reason IS NULL
