SELECT * EXCLUDE (loaded_at)
FROM raw_products
ORDER BY source_row
LIMIT 10
