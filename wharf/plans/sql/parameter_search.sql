-- The account row's parameter entries whose key matches %TIMEOUT%.
WITH e AS (
    SELECT object_id, object_kind, object_name, unnest(parameters) AS entry
    FROM account_objects WHERE object_kind = 'ACCOUNT'
), kv AS (
    SELECT object_id, object_kind, object_name,
           CASE WHEN strpos(entry, '=') > 0 THEN substr(entry, 1, strpos(entry, '=') - 1) ELSE entry END AS key,
           CASE WHEN strpos(entry, '=') > 0 THEN substr(entry, strpos(entry, '=') + 1) END AS value
    FROM e
)
SELECT * FROM kv WHERE key LIKE '%TIMEOUT%'
