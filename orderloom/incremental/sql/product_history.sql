WITH states AS (
    SELECT product_id, NULL::TIMESTAMP AS valid_from,
        struct_pack(color, product_category_name, list_price) AS state
    FROM publish_product
    UNION ALL
    SELECT product_id, changed_at,
        if(change_type = 'upsert', struct_pack(color, product_category_name, list_price), NULL)
    FROM completed_products
    JOIN usable_changes USING (table_name, row_id)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY product_id, changed_at)
), turns AS (
    SELECT *
    FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
), periods AS (
    SELECT *,
        lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM turns
)
SELECT
    product_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST))::INTEGER
        AS version_no,
    state.color,
    state.product_category_name,
    state.list_price,
    valid_from,
    valid_to
FROM periods
WHERE state IS NOT NULL
