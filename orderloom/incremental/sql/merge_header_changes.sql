SELECT *
FROM store_sales_order_header
WHERE sales_order_id NOT IN (
    SELECT changed_key FROM usable_changes WHERE table_name = 'raw_header_changes'
)
UNION ALL
SELECT * EXCLUDE (table_name, row_id, is_valid)
FROM typed_headers
SEMI JOIN final_upserts USING (table_name, row_id)
