WITH restated AS (
    SELECT year(order_date)::INTEGER AS year, color, sum(total_line_extended_price) AS revenue
    FROM merge_publish_orders
    JOIN merge_product_changes USING (product_id)
    GROUP BY ALL
)
SELECT
    year,
    color,
    original.revenue AS revenue_before,
    restated.revenue AS revenue_after,
    coalesce(original.revenue_rank = 1, false) AS was_top,
    coalesce(restated.revenue = max(restated.revenue) OVER (PARTITION BY year), false) AS is_top
FROM revenue_by_year_color original
FULL JOIN restated USING (year, color)
