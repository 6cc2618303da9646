WITH sightings AS (
    SELECT sales_order_id, loaded_at
    FROM header_outcomes
    JOIN raw_sales_order_header ON source_row = row_id
    WHERE is_valid
)
SELECT raw.source_row, l.sales_order_detail_id, l.sales_order_id, raw.loaded_at
FROM line_outcomes l
JOIN raw_sales_order_detail raw ON raw.source_row = l.row_id
WHERE l.is_valid AND NOT EXISTS (
    SELECT 1
    FROM sightings s
    WHERE s.sales_order_id = l.sales_order_id
        AND s.loaded_at >= raw.loaded_at - INTERVAL 24 HOUR
        AND s.loaded_at <= raw.loaded_at + INTERVAL 24 HOUR
)
