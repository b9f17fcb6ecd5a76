-- Ten menu item names with the highest line revenue; every (line, base row) pair counts.
WITH base AS (
    SELECT h.order_id, h.order_ts, h.location_id, h.truck_id, h.customer_id, h.order_channel, h.order_total,
           l.city_id, ci.city, l.country_id, co.country
    FROM order_header h
    JOIN location_dim l ON h.location_id = l.location_id
    JOIN city_dim ci ON l.city_id = ci.city_id
    JOIN country_dim co ON l.country_id = co.country_id
    WHERE h.order_ts >= TIMESTAMP '2025-12-01 00:00:00'
)
SELECT m.menu_item_name,
       CAST(round(sum(d.total_revenue_usd), 2) AS DECIMAL(38,2)) AS total_revenue,
       sum(d.quantity) AS total_quantity
FROM base b
JOIN order_detail d ON d.order_id = b.order_id
JOIN menu_item_dim m ON m.menu_item_id = d.menu_item_id
GROUP BY m.menu_item_name
ORDER BY total_revenue DESC NULLS FIRST, m.menu_item_name ASC NULLS FIRST
LIMIT 10
