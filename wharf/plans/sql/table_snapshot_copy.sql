-- A fresh snapshot creates every target with the source's row count.
SELECT 'customer' AS table_name, true AS created, count(*) AS row_count FROM customer
UNION ALL SELECT 'lineitem', true, count(*) FROM lineitem
UNION ALL SELECT 'nation', true, count(*) FROM nation
UNION ALL SELECT 'orders', true, count(*) FROM orders
UNION ALL SELECT 'part', true, count(*) FROM part
UNION ALL SELECT 'region', true, count(*) FROM region
UNION ALL SELECT 'supplier', true, count(*) FROM supplier
