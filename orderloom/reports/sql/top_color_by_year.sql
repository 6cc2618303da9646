SELECT year, color, revenue
FROM revenue_by_year_color
WHERE revenue_rank = 1
