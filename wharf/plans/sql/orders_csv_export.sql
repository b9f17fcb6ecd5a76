-- The recent-orders report as written to and read back from the CSV export.
WITH base AS (
    SELECT h.order_id, h.order_ts, h.location_id, h.truck_id, h.customer_id, h.order_channel, h.order_total,
           l.city_id, ci.city, l.country_id, co.country
    FROM order_header h
    JOIN location_dim l ON h.location_id = l.location_id
    JOIN city_dim ci ON l.city_id = ci.city_id
    JOIN country_dim co ON l.country_id = co.country_id
    WHERE h.order_ts >= TIMESTAMP '2025-12-01 00:00:00'
)
SELECT b.order_id, b.order_ts, b.city, b.country, b.order_channel, b.order_total,
       c.first_name || ' ' || c.last_name AS customer_name
FROM (SELECT * FROM base ORDER BY order_ts DESC, order_id ASC LIMIT 100) b
LEFT JOIN customer_dim c ON c.customer_id = b.customer_id
ORDER BY b.order_ts DESC, b.order_id ASC
