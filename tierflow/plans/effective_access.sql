-- Privileges each user can use on each object, with USAGE on its catalog and schema.
WITH mem AS (
  SELECT principal, group_name, seq AS since_seq FROM (
    SELECT lower(principal) AS principal, group_name, action, seq,
      row_number() OVER (PARTITION BY lower(principal), group_name ORDER BY seq DESC) AS rn
    FROM acl_events WHERE action IN ('ADD_MEMBER', 'REMOVE_MEMBER')) WHERE rn = 1 AND action = 'ADD_MEMBER'),
gr AS (
  SELECT principal, privilege, object_type, object_name, seq AS granted_seq FROM (
    SELECT lower(principal) AS principal, privilege, object_type, object_name, action, seq,
      row_number() OVER (PARTITION BY lower(principal), privilege, object_type, object_name ORDER BY seq DESC) AS rn
    FROM acl_events WHERE action IN ('GRANT', 'REVOKE')) WHERE rn = 1 AND action = 'GRANT'),
expanded AS (
  SELECT principal, object_type, object_name, unnest(CASE WHEN privilege <> 'ALL PRIVILEGES' THEN [privilege]
    WHEN object_type IN ('CATALOG', 'SCHEMA') THEN ['USAGE']
    WHEN object_type = 'TABLE' THEN ['SELECT', 'MODIFY']
    WHEN object_type = 'VIEW' THEN ['SELECT']
    WHEN object_type = 'FUNCTION' THEN ['EXECUTE'] ELSE [] END) AS privilege
  FROM gr WHERE privilege IS NOT NULL),
held AS (
  SELECT DISTINCT principal, object_type, object_name, privilege FROM (
    SELECT principal, object_type, object_name, privilege FROM expanded WHERE contains(principal, '@')
    UNION ALL
    SELECT m.principal, e.object_type, e.object_name, e.privilege FROM mem m JOIN expanded e ON lower(m.group_name) = e.principal WHERE contains(m.principal, '@'))),
parts AS (
  SELECT *, split_part(object_name, '.', 1) AS cat,
    CASE WHEN len(string_split(object_name, '.')) >= 2 THEN split_part(object_name, '.', 1) || '.' || split_part(object_name, '.', 2) END AS sch
  FROM held)
SELECT principal, object_type, object_name, privilege FROM parts p
WHERE EXISTS (SELECT 1 FROM held u WHERE u.principal = p.principal AND u.privilege = 'USAGE' AND u.object_type = 'CATALOG' AND u.object_name = p.cat)
  AND (p.sch IS NULL OR EXISTS (SELECT 1 FROM held u WHERE u.principal = p.principal AND u.privilege = 'USAGE' AND u.object_type = 'SCHEMA' AND u.object_name = p.sch))
