-- Group memberships in force.
WITH mem AS (
  SELECT principal, group_name, seq AS since_seq FROM (
    SELECT lower(principal) AS principal, group_name, action, seq,
      row_number() OVER (PARTITION BY lower(principal), group_name ORDER BY seq DESC) AS rn
    FROM acl_events WHERE action IN ('ADD_MEMBER', 'REMOVE_MEMBER')) WHERE rn = 1 AND action = 'ADD_MEMBER')
SELECT principal, group_name, since_seq FROM mem
