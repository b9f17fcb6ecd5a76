-- Orders whose rows on the standby copy are not the primary's, and the revenue between the two.
WITH changed AS (
    SELECT order_id FROM (SELECT * FROM order_header EXCEPT ALL SELECT * FROM order_header_replica)
    UNION
    SELECT order_id FROM (SELECT * FROM order_header_replica EXCEPT ALL SELECT * FROM order_header)
), p AS (
    SELECT order_id, min(order_ts) AS ts, sum(coalesce(order_total, 0)) AS total FROM order_header GROUP BY 1
), r AS (
    SELECT order_id, min(order_ts) AS ts, sum(coalesce(order_total, 0)) AS total FROM order_header_replica GROUP BY 1
)
SELECT CAST(coalesce(p.ts, r.ts) AS DATE) AS order_date,
       CASE WHEN r.order_id IS NULL THEN 'lost' WHEN p.order_id IS NULL THEN 'returning' ELSE 'reverted' END AS change,
       count(*) AS order_count, CAST(sum(coalesce(r.total, 0) - coalesce(p.total, 0)) AS DECIMAL(38,2)) AS revenue_change
FROM changed LEFT JOIN p USING (order_id) LEFT JOIN r USING (order_id)
GROUP BY 1, 2
