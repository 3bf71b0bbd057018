-- Objects and catalogs reached per grantee and privilege.
WITH gr AS (
  SELECT principal, privilege, object_type, object_name, seq AS granted_seq FROM (
    SELECT lower(principal) AS principal, privilege, object_type, object_name, action, seq,
      row_number() OVER (PARTITION BY lower(principal), privilege, object_type, object_name ORDER BY seq DESC) AS rn
    FROM acl_events WHERE action IN ('GRANT', 'REVOKE')) WHERE rn = 1 AND action = 'GRANT')
SELECT principal, privilege, NOT contains(principal, '@') AS is_group, count(DISTINCT (object_type, object_name)) AS objects,
  count(DISTINCT split_part(object_name, '.', 1)) AS catalogs
FROM gr GROUP BY principal, privilege
