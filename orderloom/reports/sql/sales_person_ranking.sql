SELECT
    year,
    sales_person_id,
    count(DISTINCT sales_order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(amount) AS revenue,
    CASE
        WHEN sales_person_id IS NOT NULL
            THEN rank() OVER (PARTITION BY year, sales_person_id IS NULL ORDER BY sum(amount) DESC)
    END::INTEGER AS revenue_rank
FROM described_lines
GROUP BY year, sales_person_id
