-- Members of each monthly cohort who order in a later month, and their revenue.
WITH orders AS (
    SELECT customer_id, date_trunc('month', order_ts) AS month, order_total FROM order_header WHERE customer_id IS NOT NULL
), cohorts AS (
    SELECT customer_id, min(month) AS cohort FROM orders GROUP BY 1
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY 1
)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(datediff('month', cohort, month) AS INTEGER) AS months_after, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS active_members, count(DISTINCT customer_id) / any_value(cohort_size) AS retention,
       CAST(sum(order_total) AS DECIMAL(38,2)) AS revenue
FROM orders JOIN cohorts USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, month
