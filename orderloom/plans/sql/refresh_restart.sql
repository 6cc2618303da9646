SELECT
    step,
    table_name,
    if(step <= 3, 1, 2) AS loaded_in_attempt,
    0::BIGINT AS rows_visible_after_stop,
    row_count
FROM refresh_with_quarantine
