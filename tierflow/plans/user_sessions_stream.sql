-- Runs of a user's events with no pause longer than 30 minutes.
WITH timed AS (
  SELECT user_id, ts, event_type, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
runs AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts) AS run FROM timed)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases
FROM runs GROUP BY user_id, run
