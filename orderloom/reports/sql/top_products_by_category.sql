SELECT
    year,
    product_category_name,
    product_id,
    product_desc,
    sum(amount) AS revenue,
    (rank() OVER (PARTITION BY year, product_category_name ORDER BY sum(amount) DESC))::INTEGER
        AS revenue_rank
FROM described_lines
GROUP BY year, product_category_name, product_id, product_desc
QUALIFY revenue_rank <= 3
