WITH joined AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM publish_orders
    GROUP BY customer_id
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM joined
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INTEGER AS months_since_first,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    sum(total_line_extended_price) AS revenue
FROM publish_orders
JOIN sized USING (customer_id)
GROUP BY cohort_month, months_since_first, cohort_size
