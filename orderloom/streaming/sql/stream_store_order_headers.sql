SELECT * FROM store_sales_order_header
