SELECT f.file_id, f.feed, f.status, count(r.record_no) AS row_count
FROM checked_files f
LEFT JOIN landed_records r USING (file_id)
GROUP BY ALL
