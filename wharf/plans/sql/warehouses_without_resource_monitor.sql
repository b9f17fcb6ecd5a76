-- Warehouses whose resource monitor is the text null.
SELECT object_name AS warehouse_name, size AS warehouse_size, resource_monitor AS resource_monitor_name
FROM account_objects WHERE object_kind = 'WAREHOUSE' AND resource_monitor = 'null'
