WITH RECURSIVE usage AS (
    SELECT customer_id, nullif(trim(account_number, ' '), '') AS account, count(*) AS orders
    FROM store_sales_order_header
    GROUP BY ALL
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM usage a
    JOIN usage b USING (account)
), reachable (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM usage
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON one = reached
), members AS (
    SELECT customer_id, min(reached) AS group_id FROM reachable GROUP BY customer_id
)
SELECT
    customer_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    (sum(sum(orders)) OVER (PARTITION BY group_id))::BIGINT AS group_orders
FROM members
JOIN usage USING (customer_id)
GROUP BY customer_id, group_id
