-- Every business value of the change feeds, one to a row; a redelivered message counts once.
SELECT 'raw_product_changes' AS table_name, change_seq AS row_id, column_name, raw_value
FROM raw_product_changes
UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (COLUMNS(* EXCLUDE (change_seq, changed_at, change_type)))
)
UNION
SELECT 'raw_header_changes', change_seq, column_name, raw_value
FROM raw_header_changes
UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (COLUMNS(* EXCLUDE (change_seq, changed_at, change_type)))
)
UNION
SELECT 'raw_detail_changes', change_seq, column_name, raw_value
FROM raw_detail_changes
UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (COLUMNS(* EXCLUDE (change_seq, changed_at, change_type)))
)
