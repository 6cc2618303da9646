SELECT table_name, column_name, max_length
FROM column_profile
