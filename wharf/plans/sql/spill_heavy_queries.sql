-- Queries that spilled more than twice the bytes they scanned.
SELECT query_id, user_name, warehouse_name, warehouse_size, bytes_scanned, bytes_spilled_to_remote_storage,
       CASE WHEN bytes_scanned <> 0 THEN CAST(bytes_spilled_to_remote_storage AS DOUBLE) / bytes_scanned END
           AS spilling_read_ratio
FROM query_history
WHERE bytes_spilled_to_remote_storage > 2 * bytes_scanned
ORDER BY spilling_read_ratio DESC NULLS FIRST, query_id
