-- Every business value of the raw tables, one to a row.
SELECT 'raw_products' AS table_name, source_row AS row_id, column_name, raw_value
FROM raw_products
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (source_row, loaded_at))))
UNION ALL
SELECT 'raw_sales_order_header', source_row, column_name, raw_value
FROM raw_sales_order_header
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (source_row, loaded_at))))
UNION ALL
SELECT 'raw_sales_order_detail', source_row, column_name, raw_value
FROM raw_sales_order_detail
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (source_row, loaded_at))))
