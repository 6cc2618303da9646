"""Sales analytics on Spark: from CSV deliveries to a validated star schema and its reports."""
