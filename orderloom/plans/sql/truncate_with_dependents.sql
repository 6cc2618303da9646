SELECT
    stage,
    table_name,
    if(stage >= 1 AND step IN (2, 3) OR stage = 2 AND step IN (4, 5), 0, row_count) AS row_count
FROM (SELECT *, unnest([0, 1, 2]) AS stage FROM refresh_with_quarantine)
