-- Statement timeout per (user, warehouse) pair: lowest non-zero of user and warehouse, else account.
WITH kv AS (
    SELECT object_kind, object_name, e AS entry
    FROM (SELECT object_kind, object_name, unnest(parameters) AS e FROM account_objects)
), t AS (
    SELECT object_kind, object_name, min(TRY_CAST(substr(entry, strpos(entry, '=') + 1) AS BIGINT)) AS v
    FROM kv WHERE strpos(entry, '=') > 0 AND substr(entry, 1, strpos(entry, '=') - 1) = 'STATEMENT_TIMEOUT_IN_SECONDS'
    GROUP BY object_kind, object_name
), pairs AS (
    SELECT DISTINCT user_name, warehouse_name FROM query_history
    WHERE user_name IS NOT NULL AND warehouse_name IS NOT NULL
)
SELECT p.user_name, p.warehouse_name, u.v AS user_timeout, w.v AS warehouse_timeout,
       coalesce(least(nullif(u.v, 0), nullif(w.v, 0)),
                (SELECT min(v) FROM t WHERE object_kind = 'ACCOUNT')) AS effective_timeout_sec
FROM pairs p
LEFT JOIN t u ON u.object_kind = 'USER' AND u.object_name = p.user_name
LEFT JOIN t w ON w.object_kind = 'WAREHOUSE' AND w.object_name = p.warehouse_name
