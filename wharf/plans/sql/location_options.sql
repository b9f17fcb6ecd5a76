-- Distinct city and country pairs with orders in the period, labelled.
WITH base AS (
    SELECT h.order_id, h.order_ts, h.location_id, h.truck_id, h.customer_id, h.order_channel, h.order_total,
           l.city_id, ci.city, l.country_id, co.country
    FROM order_header h
    JOIN location_dim l ON h.location_id = l.location_id
    JOIN city_dim ci ON l.city_id = ci.city_id
    JOIN country_dim co ON l.country_id = co.country_id
    WHERE h.order_ts >= TIMESTAMP '2025-12-01 00:00:00'
)
SELECT city, country, city || ', ' || country AS label
FROM (SELECT DISTINCT city, country FROM base)
ORDER BY country NULLS FIRST, city NULLS FIRST
