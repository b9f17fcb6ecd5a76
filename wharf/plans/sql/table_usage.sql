-- Statements and users of every live table and view, also through views, up to 2025-12-31 12:00.
WITH RECURSIVE relations AS (
    SELECT object_id, object_kind, coalesce(container || '.', '') || object_name AS qualified_name, depends_on
    FROM account_objects WHERE object_kind IN ('TABLE', 'VIEW') AND deleted_on IS NULL
), edges AS (
    SELECT v.object_id AS view_id, r.object_id
    FROM (SELECT object_id, unnest(depends_on) AS name FROM relations WHERE object_kind = 'VIEW') v JOIN relations r ON r.qualified_name = v.name
), used AS (
    SELECT object_id AS mentioned, object_id FROM relations
    UNION
    SELECT used.mentioned, edges.object_id FROM used JOIN edges ON edges.view_id = used.object_id
), mentions AS (
    SELECT DISTINCT query_id, user_name, start_time, upper(unnest(regexp_extract_all(query_text, '[A-Za-z0-9_$.]+'))) AS name FROM query_history
), uses AS (
    SELECT used.object_id, count(DISTINCT query_id) AS query_count, count(DISTINCT user_name) AS user_count, max(start_time) AS last_used
    FROM mentions JOIN relations r ON upper(r.qualified_name) = mentions.name JOIN used ON used.mentioned = r.object_id
    GROUP BY 1
)
SELECT object_id, object_kind, qualified_name, coalesce(query_count, 0) AS query_count, coalesce(user_count, 0) AS user_count, last_used,
       coalesce(last_used <= TIMESTAMP '2025-11-30 12:00:00', true) AS idle
FROM relations LEFT JOIN uses USING (object_id)
