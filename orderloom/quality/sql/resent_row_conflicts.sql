WITH valid_rows AS (
    SELECT table_name, row_id, min(row_id) OVER (PARTITION BY sales_order_id) AS kept_row,
        COLUMNS(* EXCLUDE (table_name, row_id, is_valid, reason))::VARCHAR
    FROM header_outcomes
    WHERE is_valid
    UNION ALL BY NAME
    SELECT table_name, row_id, min(row_id) OVER (PARTITION BY sales_order_detail_id) AS kept_row,
        COLUMNS(* EXCLUDE (table_name, row_id, is_valid, reason))::VARCHAR
    FROM line_outcomes
    WHERE is_valid
), valid_cells AS (
    SELECT *
    FROM valid_rows
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (table_name, row_id, kept_row))))
), losers AS (
    SELECT table_name, resent.row_id,
        string_agg(name, ',' ORDER BY name) FILTER (resent.value IS DISTINCT FROM kept.value)
            AS differing
    FROM valid_cells resent
    JOIN valid_cells kept USING (table_name, kept_row, name)
    WHERE kept.row_id = kept_row AND resent.row_id > kept_row
    GROUP BY ALL
)
SELECT
    table_name,
    coalesce(differing, '') AS differing_columns,
    count(*) AS row_count,
    min(row_id) AS first_source_row
FROM losers
GROUP BY ALL
