-- Metered warehouse credits beside queries and bytes scanned per warehouse and day.
WITH c AS (
    SELECT name AS warehouse_name, CAST(start_time AS DATE) AS usage_date, sum(credits_used) AS credits_used
    FROM metering_history WHERE service_type = 'WAREHOUSE_METERING' GROUP BY 1, 2
), q AS (
    SELECT warehouse_name, CAST(start_time AS DATE) AS usage_date, count(*) AS query_count,
           sum(bytes_scanned) AS bytes_scanned
    FROM query_history WHERE warehouse_name IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(c.warehouse_name, q.warehouse_name) AS warehouse_name,
       coalesce(c.usage_date, q.usage_date) AS usage_date,
       CAST(c.credits_used AS DECIMAL(38,9)) AS credits_used,
       coalesce(q.query_count, 0) AS query_count,
       CAST(coalesce(q.bytes_scanned, 0) AS BIGINT) AS bytes_scanned
FROM c FULL OUTER JOIN q ON c.warehouse_name = q.warehouse_name AND c.usage_date = q.usage_date
ORDER BY 1 NULLS FIRST, 2
