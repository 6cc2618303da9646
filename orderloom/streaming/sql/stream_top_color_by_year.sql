SELECT * FROM top_color_by_year
