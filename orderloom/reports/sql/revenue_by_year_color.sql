SELECT
    year,
    color,
    count(*) AS line_count,
    sum(amount) AS revenue,
    (rank() OVER (PARTITION BY year ORDER BY sum(amount) DESC))::INTEGER AS revenue_rank,
    sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY year), 0)::DOUBLE
        AS revenue_share
FROM described_lines
GROUP BY year, color
