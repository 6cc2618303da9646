-- Each published line with its product's columns.
SELECT *, year(order_date)::INTEGER AS year, total_line_extended_price AS amount
FROM publish_orders
JOIN publish_product USING (product_id)
