-- The messages whose row stands at the end.
SELECT table_name, row_id
FROM usable_changes
WHERE is_latest AND change_type = 'upsert'
