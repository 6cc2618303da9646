SELECT * EXCLUDE (table_name, row_id, is_valid)
FROM completed_products
WHERE table_name = 'raw_products'
    AND row_id IN (SELECT row_id FROM product_outcomes WHERE reason IS NULL)
