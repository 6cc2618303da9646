SELECT product_category_name, avg(lead_time_in_business_days) AS avg_lead_time_in_business_days
FROM described_lines
GROUP BY ALL
