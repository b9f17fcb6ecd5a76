-- Undeleted users whose last login is before 2025-11-30 12:00.
SELECT object_id, object_kind, object_name, container, created_on, deleted_on, size, auto_resume, auto_suspend, resource_monitor, last_success_login, stale, granted_roles, depends_on, replication_group, parameters FROM account_objects
WHERE object_kind = 'USER' AND deleted_on IS NULL AND last_success_login < TIMESTAMP '2025-11-30 12:00:00'
