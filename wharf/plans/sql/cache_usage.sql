-- Byte-weighted cache fraction per warehouse since 2025-11-30 12:00.
SELECT warehouse_name, count(*) AS query_count, CAST(sum(bytes_scanned) AS BIGINT) AS bytes_scanned,
       sum(bytes_scanned * percentage_scanned_from_cache) AS bytes_scanned_from_cache,
       sum(bytes_scanned * percentage_scanned_from_cache) / CAST(sum(bytes_scanned) AS DOUBLE)
           AS percent_scanned_from_cache
FROM query_history
WHERE start_time >= TIMESTAMP '2025-11-30 12:00:00' AND bytes_scanned > 0
GROUP BY warehouse_name
ORDER BY percent_scanned_from_cache NULLS FIRST, warehouse_name NULLS FIRST
