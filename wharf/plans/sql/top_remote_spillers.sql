-- The ten queries with start dates after 2025-11-16 that spilled most to remote storage.
SELECT query_id, substr(query_text, 1, 50) AS partial_query_text, user_name, warehouse_name, warehouse_size,
       bytes_spilled_to_remote_storage, start_time, end_time,
       CAST(total_elapsed_time AS DOUBLE) / 1000 AS total_elapsed_time
FROM query_history
WHERE CAST(start_time AS DATE) > DATE '2025-11-16' AND bytes_spilled_to_remote_storage > 0
ORDER BY bytes_spilled_to_remote_storage DESC, query_id
LIMIT 10
