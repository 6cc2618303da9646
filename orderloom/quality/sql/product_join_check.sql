SELECT
    count(DISTINCT l.row_id) AS line_rows,
    count(*) AS joined_rows,
    count(*) FILTER (l.product_id IS NULL) AS unreadable_rows,
    count(l.product_id) FILTER (p.product_id IS NULL) AS unmatched_rows,
    count(DISTINCT l.product_id) FILTER (p.product_id IS NULL) AS unmatched_products
FROM line_outcomes l
LEFT JOIN store_products p ON p.product_id = l.product_id
