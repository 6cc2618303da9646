WITH usual AS (
    SELECT product_sub_category_name, product_category_name AS source_category,
        count(*) AS source_products
    FROM store_products
    WHERE product_category_name IS NOT NULL
    GROUP BY product_sub_category_name, source_category
    QUALIFY row_number() OVER (
        PARTITION BY product_sub_category_name ORDER BY source_products DESC, source_category
    ) = 1
), filled AS (
    SELECT product_sub_category_name, published.product_category_name AS rule_category,
        count(*) AS filled_products
    FROM store_products stored
    JOIN publish_product published USING (product_id, product_sub_category_name)
    WHERE stored.product_category_name IS NULL
    GROUP BY ALL
)
SELECT *
FROM usual
JOIN filled USING (product_sub_category_name)
WHERE source_category <> rule_category
