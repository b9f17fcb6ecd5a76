-- Members of RG_PRIMARY that depend on objects outside the group.
WITH q AS (
    SELECT *, CASE WHEN container IS NULL THEN object_name ELSE container || '.' || object_name END AS qn
    FROM account_objects
), m AS (SELECT * FROM q WHERE replication_group = 'RG_PRIMARY'),
refs AS (
    SELECT DISTINCT object_id, object_kind, referrer, referent
    FROM (SELECT object_id, object_kind, qn AS referrer, unnest(depends_on) AS referent FROM m)
)
SELECT object_id, object_kind, referrer, referent, referent IN (SELECT qn FROM q WHERE qn IS NOT NULL) AS referent_listed
FROM refs WHERE referent NOT IN (SELECT qn FROM m WHERE qn IS NOT NULL)
