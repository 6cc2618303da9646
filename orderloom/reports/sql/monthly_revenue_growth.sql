WITH monthly AS (
    SELECT product_category_name, date_trunc('month', order_date)::DATE AS order_month,
        sum(amount) AS revenue
    FROM described_lines
    GROUP BY ALL
), months AS (
    SELECT product_category_name,
        unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE
            AS order_month
    FROM monthly
    GROUP BY product_category_name
), series AS (
    SELECT product_category_name, order_month, coalesce(revenue, 0) AS revenue
    FROM months
    LEFT JOIN monthly USING (product_category_name, order_month)
)
SELECT
    this.*,
    sum(this.revenue) OVER (
        PARTITION BY this.product_category_name, year(this.order_month) ORDER BY this.order_month
    ) AS year_to_date,
    earlier.revenue AS prior_year_revenue,
    CASE
        WHEN earlier.revenue > 0
            THEN (this.revenue - earlier.revenue)::DOUBLE / earlier.revenue::DOUBLE
    END AS growth
FROM series this
LEFT JOIN series earlier
    ON earlier.product_category_name = this.product_category_name
    AND earlier.order_month = this.order_month - INTERVAL 12 MONTH
