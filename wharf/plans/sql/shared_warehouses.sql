-- Warehouses used by more than one role since 2025-11-30 12:00 (start date read as midnight).
WITH g AS (
    SELECT warehouse_name, role_name,
           CAST(sum(execution_time) AS DOUBLE) / count(execution_time) AS average_execution_time,
           count(*) AS count_of_queries
    FROM query_history
    WHERE CAST(start_time AS DATE) >= TIMESTAMP '2025-11-30 12:00:00'
    GROUP BY warehouse_name, role_name
), r AS (
    SELECT *, count(role_name) OVER (PARTITION BY warehouse_name) AS roles_per_warehouse FROM g
)
SELECT * FROM r WHERE roles_per_warehouse > 1
ORDER BY roles_per_warehouse DESC, warehouse_name NULLS FIRST, role_name NULLS FIRST
