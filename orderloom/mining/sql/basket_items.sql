-- The distinct products bought in each order.
SELECT DISTINCT sales_order_id, product_id
FROM publish_orders
WHERE order_qty > 0
