-- Warehouses with no warehouse-metering interval after 2025-11-30 12:00.
SELECT object_id, object_kind, object_name, container, created_on, deleted_on, size, auto_resume, auto_suspend, resource_monitor, last_success_login, stale, granted_roles, depends_on, replication_group, parameters FROM account_objects o
WHERE object_kind = 'WAREHOUSE'
  AND NOT EXISTS (SELECT 1 FROM metering_history m
                  WHERE m.service_type = 'WAREHOUSE_METERING' AND m.name = o.object_name
                    AND m.start_time > TIMESTAMP '2025-11-30 12:00:00')
