WITH RECURSIVE items AS (
    SELECT *,
        count(*) OVER (PARTITION BY product_id) AS own_count,
        (SELECT count(DISTINCT sales_order_id) FROM basket_items) AS baskets
    FROM basket_items
    QUALIFY own_count >= 10 AND own_count * 1000 >= baskets
), sets (sales_order_id, ids, order_count, expected) AS (
    SELECT sales_order_id, [product_id], own_count, own_count::DOUBLE FROM items
    UNION ALL
    SELECT sales_order_id, list_append(ids, product_id),
        count(*) OVER (PARTITION BY ids, product_id) AS together, expected * own_count / baskets
    FROM sets
    JOIN items USING (sales_order_id)
    WHERE product_id > ids[-1] AND len(ids) < 4
    QUALIFY together >= 10 AND together * 1000 >= baskets
)
SELECT DISTINCT
    array_to_string(ids, ',') AS product_ids,
    len(ids)::INTEGER AS set_size,
    order_count,
    order_count / expected AS lift
FROM sets
WHERE len(ids) > 1
