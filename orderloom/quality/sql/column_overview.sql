-- The main findings of the raw checks, side by side for each column.
SELECT
    p.* EXCLUDE (max_length),
    (
        SELECT count(*)
        FROM (SELECT * EXCLUDE (row_id) FROM raw_cells GROUP BY ALL HAVING count(*) > 1) r
        WHERE r.table_name = p.table_name AND r.column_name = p.column_name AND raw_value <> ''
    ) AS repeated_values,
    max_length,
    (
        SELECT coalesce(sum(f.row_count), 0)::BIGINT
        FROM cast_failures f
        WHERE f.table_name = p.table_name AND f.column_name = p.column_name
    ) AS cast_failure_rows,
    CASE table_name || '.' || column_name
        WHEN 'raw_sales_order_detail.salesorderid'
            THEN (SELECT h.unmatched_rows FROM header_join_check h)
        WHEN 'raw_sales_order_detail.productid'
            THEN (SELECT j.unmatched_rows FROM product_join_check j)
    END AS unmatched_rows,
    (
        SELECT sum(violation_count)::BIGINT
        FROM price_rule_violations
        WHERE if(rule_name = 'negative_price', 'unitprice', 'unitpricediscount') = p.column_name
    ) AS price_violations
FROM column_profile p
