WITH readings AS (
    SELECT year, amount,
        CASE
            WHEN unit_price_discount > 0 AND unit_price_discount <= 1
                THEN round(unit_price::DECIMAL(20, 4) * order_qty * (1 - unit_price_discount), 4)
        END AS as_rate
    FROM described_lines
)
SELECT
    year,
    count(as_rate) AS ambiguous_lines,
    sum(amount) AS revenue,
    sum(coalesce(as_rate, amount)) AS revenue_if_rate,
    revenue_if_rate - revenue AS difference
FROM readings
GROUP BY year
