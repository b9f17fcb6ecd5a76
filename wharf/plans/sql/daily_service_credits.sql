-- Credits and metered intervals per service and day over the whole history.
SELECT service_type, CAST(start_time AS DATE) AS usage_date,
       CAST(sum(credits_used) AS DECIMAL(38,9)) AS credits_used,
       CAST(sum(credits_used_cloud_services) AS DECIMAL(38,9)) AS credits_used_cloud_services,
       count(*) AS intervals
FROM metering_history GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
