WITH earning AS (
    SELECT product_id, sum(total_line_extended_price) AS revenue
    FROM publish_orders
    GROUP BY product_id
    HAVING revenue > 0
), placed AS (
    SELECT
        *,
        row_number() OVER best_first AS revenue_position,
        sum(revenue) OVER best_first AS cumulative_revenue,
        sum(revenue) OVER () AS total
    FROM earning
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT
    * EXCLUDE (total),
    CASE
        WHEN (cumulative_revenue - revenue) * 100 < total * 80 THEN 'A'
        WHEN (cumulative_revenue - revenue) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM placed
