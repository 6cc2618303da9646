WITH numbers AS (
    SELECT
        max(try_cast(bare AS DECIMAL(38, 18))) FILTER (column_name = 'unitprice') AS price,
        max(try_cast(bare AS DECIMAL(38, 18))) FILTER (column_name <> 'unitprice') AS discount
    FROM checked_cells
    WHERE table_name = 'raw_sales_order_detail'
        AND column_name IN ('unitprice', 'unitpricediscount')
        AND regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    GROUP BY row_id
)
SELECT 'negative_price' AS rule_name, count(price) AS checked_rows,
    count(*) FILTER (price < 0) AS violation_count
FROM numbers
UNION ALL
SELECT 'negative_discount', count(discount), count(*) FILTER (discount < 0) FROM numbers
UNION ALL
SELECT 'discount_above_price', count(discount > price), count(*) FILTER (discount > price)
FROM numbers
