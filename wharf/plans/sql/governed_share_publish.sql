-- Rows published per allow-listed table for SALES_ANALYST.
SELECT 'customer' AS table_name, count(*) AS row_count FROM customer WHERE c_mktsegment IN ('AUTOMOBILE', 'MACHINERY')
UNION ALL SELECT 'lineitem', count(*) FROM lineitem
UNION ALL SELECT 'nation', count(*) FROM nation
