-- Undeleted roles with no query after 2025-11-30 12:00.
SELECT object_id, object_kind, object_name, container, created_on, deleted_on, size, auto_resume, auto_suspend, resource_monitor, last_success_login, stale, granted_roles, depends_on, replication_group, parameters FROM account_objects o
WHERE object_kind = 'ROLE' AND deleted_on IS NULL
  AND NOT EXISTS (SELECT 1 FROM query_history q
                  WHERE q.role_name = o.object_name AND q.start_time > TIMESTAMP '2025-11-30 12:00:00')
