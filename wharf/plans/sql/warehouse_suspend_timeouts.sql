-- Every warehouse's auto-suspend in seconds and minutes rounded half up, longest first.
SELECT object_name AS warehouse_name, size AS warehouse_size, auto_suspend AS auto_suspend_sec,
       CAST(round(CAST(auto_suspend AS DECIMAL(20,0)) / 60) AS BIGINT) AS auto_suspend_min
FROM account_objects WHERE object_kind = 'WAREHOUSE'
ORDER BY auto_suspend_sec DESC NULLS FIRST, warehouse_name NULLS FIRST
