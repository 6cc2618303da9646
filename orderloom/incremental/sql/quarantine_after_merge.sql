WITH old AS (
    SELECT * FROM line_outcomes WHERE is_valid AND reason IS DISTINCT FROM 'duplicate_key'
), final_lines AS (
    SELECT * EXCLUDE (reason)
    FROM old
    WHERE sales_order_detail_id NOT IN (
        SELECT changed_key FROM usable_changes WHERE table_name = 'raw_detail_changes'
    )
    UNION ALL
    SELECT * FROM typed_lines SEMI JOIN final_upserts USING (table_name, row_id)
), new AS (
    SELECT
        *,
        CASE
            WHEN sales_order_id NOT IN (SELECT sales_order_id FROM merge_header_changes)
                THEN 'missing_order'
            WHEN product_id NOT IN (SELECT product_id FROM merge_product_changes)
                THEN 'missing_product'
            WHEN abs((unit_price - unit_price_discount)::DECIMAL(24, 4) * order_qty) >= 100000000
                THEN 'amount_overflow'
        END AS reason
    FROM final_lines
)
SELECT
    sales_order_detail_id,
    coalesce(new.sales_order_id, old.sales_order_id) AS sales_order_id,
    coalesce(new.product_id, old.product_id) AS product_id,
    if(old.is_valid, coalesce(old.reason, 'published'), 'absent') AS state_before,
    if(new.is_valid, coalesce(new.reason, 'published'), 'absent') AS state_after
FROM old
FULL JOIN new USING (sales_order_detail_id)
WHERE old.reason IS NOT NULL OR new.reason IS NOT NULL
