-- Revenue and distinct orders per calendar day.
WITH base AS (
    SELECT h.order_id, h.order_ts, h.location_id, h.truck_id, h.customer_id, h.order_channel, h.order_total,
           l.city_id, ci.city, l.country_id, co.country
    FROM order_header h
    JOIN location_dim l ON h.location_id = l.location_id
    JOIN city_dim ci ON l.city_id = ci.city_id
    JOIN country_dim co ON l.country_id = co.country_id
    WHERE h.order_ts >= TIMESTAMP '2025-12-01 00:00:00'
)
SELECT CAST(order_ts AS DATE) AS order_date,
       CAST(round(sum(order_total), 2) AS DECIMAL(38,2)) AS daily_revenue,
       count(DISTINCT order_id) AS daily_orders
FROM base GROUP BY 1 ORDER BY 1
