SELECT * FROM delivered_column_overview
