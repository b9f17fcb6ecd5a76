-- Distinct orders and exact average order value per hour of day.
WITH base AS (
    SELECT h.order_id, h.order_ts, h.location_id, h.truck_id, h.customer_id, h.order_channel, h.order_total,
           l.city_id, ci.city, l.country_id, co.country
    FROM order_header h
    JOIN location_dim l ON h.location_id = l.location_id
    JOIN city_dim ci ON l.city_id = ci.city_id
    JOIN country_dim co ON l.country_id = co.country_id
    WHERE h.order_ts >= TIMESTAMP '2025-12-01 00:00:00'
)
SELECT CAST(hour(order_ts) AS INTEGER) AS hour_of_day, count(DISTINCT order_id) AS order_count,
       CAST(CAST(CASE WHEN count(order_total) > 0 THEN
        (CASE WHEN sum(order_total) < 0 THEN -1 ELSE 1 END)
        * ((abs(CAST(sum(order_total) * 100 AS HUGEINT)) * 2 + count(order_total)) // (2 * count(order_total)))
    END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_order_value
FROM base GROUP BY 1 ORDER BY 1
