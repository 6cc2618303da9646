WITH final_lines AS (
    SELECT * EXCLUDE (reason)
    FROM line_outcomes
    WHERE is_valid
        AND reason IS DISTINCT FROM 'duplicate_key'
        AND sales_order_detail_id NOT IN (
            SELECT changed_key FROM usable_changes WHERE table_name = 'raw_detail_changes'
        )
    UNION ALL
    SELECT * FROM typed_lines SEMI JOIN final_upserts USING (table_name, row_id)
)
SELECT
    l.sales_order_detail_id,
    l.* EXCLUDE (sales_order_detail_id, table_name, row_id, is_valid),
    h.* EXCLUDE (sales_order_id, freight),
    h.freight AS total_order_freight,
    t.lead_time_in_business_days,
    try_cast((l.unit_price - l.unit_price_discount)::DECIMAL(24, 4) * l.order_qty AS DECIMAL(12, 4))
        AS total_line_extended_price
FROM final_lines l
JOIN merge_header_changes h USING (sales_order_id)
JOIN lead_times t USING (order_date, ship_date)
SEMI JOIN merge_product_changes USING (product_id)
WHERE total_line_extended_price IS NOT NULL
