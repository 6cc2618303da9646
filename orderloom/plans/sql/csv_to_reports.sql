SELECT
    'top_color' AS report, year, color AS label, revenue,
    NULL::DOUBLE AS avg_lead_time_in_business_days
FROM delivered_top_color_by_year
UNION ALL
SELECT 'avg_lead_time', NULL, product_category_name, NULL, avg_lead_time_in_business_days
FROM delivered_avg_lead_time_by_category
