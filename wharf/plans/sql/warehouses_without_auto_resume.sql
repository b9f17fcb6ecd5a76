-- Warehouses whose auto_resume is exactly the text false.
SELECT object_name AS warehouse_name, size AS warehouse_size
FROM account_objects WHERE object_kind = 'WAREHOUSE' AND auto_resume = 'false'
