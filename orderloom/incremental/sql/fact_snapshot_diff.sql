WITH versions AS (
    SELECT -1 AS side, * FROM publish_orders
    UNION ALL SELECT 1, * FROM merge_publish_orders
), differences AS (
    SELECT sales_order_detail_id, name
    FROM (
        SELECT sales_order_detail_id, COLUMNS(* EXCLUDE (side, sales_order_detail_id))::VARCHAR
        FROM versions
    )
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (sales_order_detail_id))))
    GROUP BY sales_order_detail_id, name
    HAVING count(DISTINCT [value]) > 1
), updates AS (
    SELECT sales_order_detail_id, string_agg(name, ',' ORDER BY name) AS changed_columns
    FROM differences
    GROUP BY sales_order_detail_id
)
SELECT
    sales_order_detail_id,
    CASE sum(side) WHEN 1 THEN 'insert' WHEN -1 THEN 'delete' ELSE 'update' END AS change_kind,
    changed_columns,
    sum(side * total_line_extended_price) AS amount_delta
FROM versions
LEFT JOIN updates USING (sales_order_detail_id)
GROUP BY sales_order_detail_id, changed_columns
HAVING sum(side) <> 0 OR changed_columns IS NOT NULL
