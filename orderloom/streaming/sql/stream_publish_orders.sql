SELECT * FROM publish_orders
