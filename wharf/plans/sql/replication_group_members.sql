-- Listing rows of replication group RG_PRIMARY with their qualified names.
SELECT object_id, object_kind, object_name, container,
       CASE WHEN container IS NULL THEN object_name ELSE container || '.' || object_name END AS qualified_name
FROM account_objects WHERE replication_group = 'RG_PRIMARY'
