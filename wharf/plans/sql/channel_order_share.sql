-- Each channel's fraction of the summed per-channel order counts.
WITH base AS (
    SELECT h.order_id, h.order_ts, h.location_id, h.truck_id, h.customer_id, h.order_channel, h.order_total,
           l.city_id, ci.city, l.country_id, co.country
    FROM order_header h
    JOIN location_dim l ON h.location_id = l.location_id
    JOIN city_dim ci ON l.city_id = ci.city_id
    JOIN country_dim co ON l.country_id = co.country_id
    WHERE h.order_ts >= TIMESTAMP '2025-12-01 00:00:00'
), by_channel AS (
    SELECT coalesce(order_channel, 'Unknown') AS channel, count(DISTINCT order_id) AS order_count
    FROM base GROUP BY 1
)
SELECT channel, order_count,
       CASE WHEN sum(order_count) OVER () <> 0
            THEN CAST(order_count AS DOUBLE) / CAST(sum(order_count) OVER () AS DOUBLE) END AS share
FROM by_channel
ORDER BY order_count DESC, channel NULLS FIRST
