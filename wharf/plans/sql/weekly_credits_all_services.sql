-- Average of daily credit sums per service and Monday week since 2024-12-31 12:00.
WITH d AS (
    SELECT service_type, CAST(start_time AS DATE) AS usage_date, sum(credits_used) AS daily_credits
    FROM metering_history
    WHERE start_time >= TIMESTAMP '2024-12-31 12:00:00'
    GROUP BY 1, 2
)
SELECT service_type, CAST(date_trunc('week', usage_date) AS DATE) AS week_start,
       CAST(sum(daily_credits) AS DOUBLE) / count(daily_credits) AS avg_daily_credits
FROM d GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
