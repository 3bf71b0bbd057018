-- Revokes and removals that undid nothing.
WITH g AS (
  SELECT seq, action, lower(principal) AS principal,
    lag(action) OVER (PARTITION BY lower(principal), privilege, object_type, object_name ORDER BY seq) AS prev
  FROM acl_events WHERE action IN ('GRANT', 'REVOKE')),
m AS (
  SELECT seq, action, lower(principal) AS principal,
    lag(action) OVER (PARTITION BY lower(principal), group_name ORDER BY seq) AS prev
  FROM acl_events WHERE action IN ('ADD_MEMBER', 'REMOVE_MEMBER'))
SELECT seq, action, principal FROM g WHERE action = 'REVOKE' AND (prev IS NULL OR prev = 'REVOKE')
UNION ALL
SELECT seq, action, principal FROM m WHERE action = 'REMOVE_MEMBER' AND (prev IS NULL OR prev = 'REMOVE_MEMBER')
