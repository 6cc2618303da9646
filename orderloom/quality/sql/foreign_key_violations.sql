SELECT row_id AS source_row, 'fk_detail_to_header' AS constraint_name, sales_order_id AS missing_key
FROM line_outcomes
ANTI JOIN store_sales_order_header USING (sales_order_id)
WHERE sales_order_id IS NOT NULL
UNION ALL
SELECT row_id, 'fk_detail_to_product', product_id
FROM line_outcomes
ANTI JOIN store_products USING (product_id)
WHERE product_id IS NOT NULL
