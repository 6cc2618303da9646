SELECT
    coalesce(reason, 'published') AS outcome,
    count(*) AS line_count,
    sum((unit_price - unit_price_discount)::DECIMAL(24, 4) * order_qty) FILTER (is_valid) AS amount
FROM line_outcomes
GROUP BY outcome
