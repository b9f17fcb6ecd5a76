-- Unweighted mean share of partitions scanned per (user, warehouse), start dates after 2025-11-16.
SELECT user_name, warehouse_name,
       avg(CASE WHEN partitions_total > 0 THEN CAST(partitions_scanned AS DOUBLE) / partitions_total ELSE 0 END)
           AS avg_pct_scanned
FROM query_history
WHERE CAST(start_time AS DATE) > DATE '2025-11-16'
GROUP BY user_name, warehouse_name
ORDER BY avg_pct_scanned DESC NULLS FIRST, user_name NULLS FIRST, warehouse_name NULLS FIRST
