-- The usable messages of all change feeds, marking the latest one of each key.
WITH messages AS (
    SELECT 'raw_product_changes' AS table_name, 'productid' AS key_column,
        change_seq AS row_id, changed_at, change_type
    FROM raw_product_changes
    UNION
    SELECT 'raw_header_changes', 'salesorderid', change_seq, changed_at, change_type
    FROM raw_header_changes
    UNION
    SELECT 'raw_detail_changes', 'salesorderdetailid', change_seq, changed_at, change_type
    FROM raw_detail_changes
)
SELECT
    table_name,
    row_id,
    changed_at,
    change_type,
    plain[key_column]::BIGINT AS changed_key,
    row_number() OVER (
        PARTITION BY table_name, plain[key_column] ORDER BY changed_at DESC, row_id DESC
    ) = 1 AS is_latest
FROM messages
JOIN checked_rows USING (table_name, row_id)
WHERE changed_at IS NOT NULL
    AND (change_type = 'upsert' AND is_valid OR change_type = 'delete' AND changed_key IS NOT NULL)
