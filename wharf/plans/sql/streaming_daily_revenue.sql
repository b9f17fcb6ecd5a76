-- Revenue and distinct orders per (order date, country) over every order row, as a batch.
SELECT CAST(h.order_ts AS DATE) AS order_date, co.country,
       CAST(round(sum(h.order_total), 2) AS DECIMAL(38,2)) AS daily_revenue,
       count(DISTINCT h.order_id) AS daily_orders
FROM order_header h
JOIN location_dim l ON h.location_id = l.location_id
JOIN city_dim ci ON l.city_id = ci.city_id
JOIN country_dim co ON l.country_id = co.country_id
GROUP BY 1, 2
ORDER BY 1, 2 NULLS FIRST
