-- Union of the eight hygiene checks as of 2025-12-31 12:00.
SELECT 'no_auto_resume' AS "check", object_id, object_kind, object_name FROM account_objects
WHERE object_kind = 'WAREHOUSE' AND auto_resume = 'false'
UNION ALL
SELECT 'no_auto_suspend', object_id, object_kind, object_name FROM account_objects
WHERE object_kind = 'WAREHOUSE' AND coalesce(auto_suspend, 0) = 0
UNION ALL
SELECT 'no_resource_monitor', object_id, object_kind, object_name FROM account_objects
WHERE object_kind = 'WAREHOUSE' AND resource_monitor = 'null'
UNION ALL
SELECT 'idle_user', object_id, object_kind, object_name FROM account_objects
WHERE object_kind = 'USER' AND deleted_on IS NULL AND last_success_login < TIMESTAMP '2025-11-30 12:00:00'
UNION ALL
SELECT 'never_logged_in', object_id, object_kind, object_name FROM account_objects
WHERE object_kind = 'USER' AND last_success_login IS NULL
UNION ALL
SELECT 'idle_role', object_id, object_kind, object_name FROM account_objects o
WHERE object_kind = 'ROLE' AND deleted_on IS NULL
  AND NOT EXISTS (SELECT 1 FROM query_history q
                  WHERE q.role_name = o.object_name AND q.start_time > TIMESTAMP '2025-11-30 12:00:00')
UNION ALL
SELECT 'idle_warehouse', object_id, object_kind, object_name FROM account_objects o
WHERE object_kind = 'WAREHOUSE'
  AND NOT EXISTS (SELECT 1 FROM metering_history m
                  WHERE m.service_type = 'WAREHOUSE_METERING' AND m.name = o.object_name
                    AND m.start_time > TIMESTAMP '2025-11-30 12:00:00')
UNION ALL
SELECT 'stale_stream', object_id, object_kind, object_name FROM account_objects
WHERE object_kind = 'STREAM' AND stale
