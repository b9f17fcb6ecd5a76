-- Warehouses whose auto_suspend is NULL or 0.
SELECT object_name AS warehouse_name, size AS warehouse_size
FROM account_objects WHERE object_kind = 'WAREHOUSE' AND coalesce(auto_suspend, 0) = 0
