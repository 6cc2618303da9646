SELECT
    loaded_at::DATE AS load_date,
    count(*) AS row_count,
    count(*) FILTER (NOT is_valid) AS invalid_rows,
    count(*) FILTER (is_valid AND unit_price_discount NOT BETWEEN 0 AND unit_price)
        AS price_rule_rows,
    count(*) FILTER (is_valid AND order_qty < 0) AS return_rows
FROM line_outcomes
JOIN raw_sales_order_detail ON source_row = row_id
GROUP BY load_date
