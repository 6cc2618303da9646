SELECT
    if(
        stored.product_category_name IS NOT NULL,
        1,
        1 + list_position(
            ['Clothing', 'Accessories', 'Components', 'Others'], m.product_category_name
        )
    ) AS rule_no,
    m.product_category_name,
    stored.product_sub_category_name,
    count(*) AS product_count,
    sum(m.revenue) AS revenue
FROM store_products stored
JOIN product_margin m USING (product_id)
GROUP BY ALL
