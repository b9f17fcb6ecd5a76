-- Users by near-full scans (over 95 % of partitions) since 2025-11-30 12:00, CREATE statements excepted.
SELECT user_name, count(*) AS count_of_queries
FROM query_history
WHERE start_time >= TIMESTAMP '2025-11-30 12:00:00'
  AND partitions_scanned > 0.95 * partitions_total
  AND query_type NOT LIKE 'CREATE%'
GROUP BY user_name
ORDER BY count_of_queries DESC, user_name NULLS FIRST
