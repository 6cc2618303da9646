SELECT *
FROM publish_product
WHERE product_id NOT IN (
    SELECT changed_key FROM usable_changes WHERE table_name = 'raw_product_changes'
)
UNION ALL
SELECT * EXCLUDE (table_name, row_id, is_valid)
FROM completed_products
SEMI JOIN final_upserts USING (table_name, row_id)
