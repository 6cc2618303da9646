WITH runs AS (
    SELECT *, sum(rows_quarantined) OVER (PARTITION BY run_no) = 0 AS committed
    FROM (
        SELECT 1 AS run_no, * FROM delivered_refresh_with_quarantine
        UNION ALL SELECT 2, * FROM refresh_with_quarantine
    )
)
SELECT
    run_no,
    step,
    table_name,
    rows_quarantined AS violating_rows,
    committed,
    coalesce(
        last_value(if(committed, row_count, NULL) IGNORE NULLS)
            OVER (PARTITION BY step ORDER BY run_no),
        0
    ) AS visible_rows
FROM runs
