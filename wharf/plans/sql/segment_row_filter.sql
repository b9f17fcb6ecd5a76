-- Customer rows SALES_ANALYST may see: the AUTOMOBILE and MACHINERY segments.
SELECT * FROM customer WHERE c_mktsegment IN ('AUTOMOBILE', 'MACHINERY')
