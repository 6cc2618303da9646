WITH priced AS (
    SELECT sales_order_detail_id, product_id, unit_price FROM publish_orders WHERE unit_price > 0
), medians AS (
    SELECT product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY product_id
    HAVING count(*) >= 5
)
SELECT *
FROM priced
JOIN medians USING (product_id)
WHERE unit_price > 5 * median_price OR 5 * unit_price < median_price
