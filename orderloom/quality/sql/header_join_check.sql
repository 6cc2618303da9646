WITH per_line AS (
    SELECT count(*) AS joined, count(h.source_row) AS matches
    FROM raw_sales_order_detail l
    LEFT JOIN raw_sales_order_header h USING (salesorderid)
    GROUP BY l.source_row
)
SELECT
    count(*) AS line_rows,
    coalesce(sum(joined), 0)::BIGINT AS joined_rows,
    count(*) FILTER (matches = 0) AS unmatched_rows,
    count(*) FILTER (matches > 1) AS multiplied_rows
FROM per_line
