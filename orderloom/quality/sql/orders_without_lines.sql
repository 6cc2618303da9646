SELECT h.sales_order_id, h.order_date, h.freight, count(l.row_id) AS rejected_lines
FROM store_sales_order_header h
LEFT JOIN line_outcomes l USING (sales_order_id)
GROUP BY h.sales_order_id, h.order_date, h.freight
HAVING count(l.row_id) = count(l.reason)
