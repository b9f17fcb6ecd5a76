-- Average of daily credit sums per Monday week for AUTO_CLUSTERING since 2024-12-31 12:00.
WITH d AS (
    SELECT CAST(start_time AS DATE) AS usage_date, sum(credits_used) AS daily_credits
    FROM metering_history
    WHERE service_type = 'AUTO_CLUSTERING' AND start_time >= TIMESTAMP '2024-12-31 12:00:00'
    GROUP BY 1
)
SELECT CAST(date_trunc('week', usage_date) AS DATE) AS week_start,
       CAST(sum(daily_credits) AS DOUBLE) / count(daily_credits) AS avg_daily_credits
FROM d GROUP BY 1 ORDER BY 1
