-- Every role each undeleted role inherits, with the fewest edges.
WITH RECURSIVE roles AS (
    SELECT object_name FROM account_objects WHERE object_kind = 'ROLE' AND deleted_on IS NULL
), edges AS (
    SELECT DISTINCT role, granted FROM (
        SELECT object_name AS role, unnest(granted_roles) AS granted
        FROM account_objects WHERE object_kind = 'ROLE' AND deleted_on IS NULL
    ) WHERE granted IN (SELECT object_name FROM roles)
), walk(role, inherited_role, depth) AS (
    SELECT role, granted, 1 FROM edges
    UNION
    SELECT w.role, e.granted, w.depth + 1 FROM walk w JOIN edges e ON e.role = w.inherited_role
    WHERE w.depth < (SELECT count(*) FROM roles)
), closure AS (
    SELECT role, inherited_role, CAST(min(depth) AS INTEGER) AS depth
    FROM walk WHERE role <> inherited_role GROUP BY role, inherited_role
)
SELECT * FROM closure
