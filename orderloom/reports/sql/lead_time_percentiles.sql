SELECT
    product_category_name,
    online_order_flag,
    n AS line_count,
    sorted[(50 * n + 99) // 100] AS p50,
    sorted[(90 * n + 99) // 100] AS p90,
    sorted[(99 * n + 99) // 100] AS p99,
    sorted[n] AS max_lead_time
FROM (
    SELECT product_category_name, online_order_flag, count(*) AS n,
        list_sort(list(lead_time_in_business_days)) AS sorted
    FROM described_lines
    GROUP BY ALL
)
