-- Direct and inherited roles of every undeleted user.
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
), direct AS (
    SELECT DISTINCT user_name, role FROM (
        SELECT object_name AS user_name, unnest(granted_roles) AS role
        FROM account_objects WHERE object_kind = 'USER' AND deleted_on IS NULL
    ) WHERE role IN (SELECT object_name FROM roles)
), everything AS (
    SELECT user_name, role, 1 AS depth, true AS direct FROM direct
    UNION ALL
    SELECT d.user_name, c.inherited_role, c.depth + 1, false FROM direct d JOIN closure c ON c.role = d.role
)
SELECT user_name, role, CAST(min(depth) AS INTEGER) AS depth, bool_or(direct) AS direct
FROM everything GROUP BY user_name, role
