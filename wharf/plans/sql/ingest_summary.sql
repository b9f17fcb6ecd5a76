-- Daily file-load summary per table and ingest method over the whole copy history.
SELECT CAST(last_load_time AS DATE) AS load_date, status, table_catalog_name AS database_name,
       table_schema_name AS schema_name, table_name,
       CASE WHEN pipe_name IS NULL THEN 'COPY' ELSE 'PIPE' END AS ingest_method,
       CAST(sum(row_count) AS BIGINT) AS row_count, CAST(sum(row_parsed) AS BIGINT) AS rows_parsed,
       CAST(sum(file_size) AS DOUBLE) / count(file_size) AS avg_file_size_bytes,
       CAST(sum(file_size) AS BIGINT) AS total_file_size_bytes,
       CAST(sum(file_size) AS DOUBLE) / 1024 AS total_file_size_kb,
       CAST(sum(file_size) AS DOUBLE) / 1048576 AS total_file_size_mb,
       CAST(sum(file_size) AS DOUBLE) / 1073741824 AS total_file_size_gb,
       CAST(sum(file_size) AS DOUBLE) / 1099511627776 AS total_file_size_tb
FROM copy_history
GROUP BY ALL
ORDER BY database_name NULLS FIRST, schema_name NULLS FIRST, table_name NULLS FIRST, load_date NULLS FIRST, status NULLS FIRST
