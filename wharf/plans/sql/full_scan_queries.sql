-- The fifty near-full scans since 2025-11-30 12:00 with most partitions scanned.
SELECT * FROM query_history
WHERE start_time >= TIMESTAMP '2025-11-30 12:00:00'
  AND partitions_scanned > 0.95 * partitions_total
  AND query_type NOT LIKE 'CREATE%'
ORDER BY partitions_scanned DESC NULLS FIRST, query_id
LIMIT 50
