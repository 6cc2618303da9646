SELECT
    (3 - bit_count(grouping(year, product_category_name, product_sub_category_name)))::INTEGER
        AS depth,
    year,
    product_category_name,
    product_sub_category_name,
    sum(amount) AS revenue,
    sum(order_qty)::BIGINT AS net_units,
    count(DISTINCT sales_order_id) AS order_count
FROM described_lines
GROUP BY ROLLUP (year, product_category_name, product_sub_category_name)
HAVING count(*) > 0
