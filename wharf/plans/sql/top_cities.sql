-- Ten (city, country) pairs with the highest revenue.
WITH base AS (
    SELECT h.order_id, h.order_ts, h.location_id, h.truck_id, h.customer_id, h.order_channel, h.order_total,
           l.city_id, ci.city, l.country_id, co.country
    FROM order_header h
    JOIN location_dim l ON h.location_id = l.location_id
    JOIN city_dim ci ON l.city_id = ci.city_id
    JOIN country_dim co ON l.country_id = co.country_id
    WHERE h.order_ts >= TIMESTAMP '2025-12-01 00:00:00'
)
SELECT city, country, CAST(round(sum(order_total), 2) AS DECIMAL(38,2)) AS total_revenue,
       count(DISTINCT order_id) AS total_orders, city || ', ' || country AS location
FROM base GROUP BY city, country
ORDER BY total_revenue DESC NULLS FIRST, country NULLS FIRST, city NULLS FIRST
LIMIT 10
