WITH demand AS (
    SELECT product_id, reorder_point, order_date + days_later::INTEGER AS end_date,
        sum(order_qty)::BIGINT AS units
    FROM (SELECT *, unnest(range(28)) AS days_later FROM described_lines WHERE order_qty > 0)
    GROUP BY ALL
)
SELECT
    product_id,
    units AS peak_units,
    end_date AS peak_end_date,
    reorder_point,
    units > reorder_point AS exceeds_reorder_point
FROM demand
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY units DESC, end_date) = 1
