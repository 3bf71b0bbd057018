-- Per column of the HR feeds and month of arrival: how far the shares of its values moved.
WITH cells AS (
  SELECT 'employee_feed' AS table_name, column_name, month, nullif(value, '<none>') AS value FROM (
    UNPIVOT (SELECT date_trunc('month', arrived_at)::DATE AS month, coalesce(COLUMNS(* EXCLUDE (source_file, arrived_at))::VARCHAR, '<none>') FROM employee_feed)
    ON COLUMNS(* EXCLUDE (month)) INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'training_feed' AS table_name, column_name, month, nullif(value, '<none>') AS value FROM (
    UNPIVOT (SELECT date_trunc('month', arrived_at)::DATE AS month, coalesce(COLUMNS(* EXCLUDE (source_file, arrived_at))::VARCHAR, '<none>') FROM training_feed)
    ON COLUMNS(* EXCLUDE (month)) INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'survey_feed' AS table_name, column_name, month, nullif(value, '<none>') AS value FROM (
    UNPIVOT (SELECT date_trunc('month', arrived_at)::DATE AS month, coalesce(COLUMNS(* EXCLUDE (source_file, arrived_at))::VARCHAR, '<none>') FROM survey_feed)
    ON COLUMNS(* EXCLUDE (month)) INTO NAME column_name VALUE value)),
months AS (
  SELECT *, lag(month) OVER (PARTITION BY table_name, column_name ORDER BY month) AS before FROM (
    SELECT table_name, column_name, month, count(*) AS lines, count(*) - count(value) AS null_lines FROM cells GROUP BY ALL)),
shares AS (
  SELECT c.table_name, c.column_name, c.month, c.value, count(*) / any_value(m.lines) AS share
  FROM cells c JOIN months m USING (table_name, column_name, month) GROUP BY ALL),
seen AS (
  SELECT table_name, column_name, month, count(*) AS new_values FROM (
    SELECT table_name, column_name, value, min(month) AS month FROM cells WHERE value IS NOT NULL GROUP BY ALL) GROUP BY ALL),
kept AS (
  SELECT a.table_name, a.column_name, a.month, sum(least(a.share, b.share)) AS common
  FROM months m JOIN shares a USING (table_name, column_name, month)
  JOIN shares b ON b.table_name = a.table_name AND b.column_name = a.column_name AND b.month = m.before AND b.value IS NOT DISTINCT FROM a.value
  GROUP BY ALL)
SELECT m.table_name, m.column_name, m.month, m.lines, m.null_lines, coalesce(s.new_values, 0) AS new_values,
  CASE WHEN m.before IS NOT NULL THEN 1 - coalesce(k.common, 0) END AS drift
FROM months m LEFT JOIN seen s USING (table_name, column_name, month) LEFT JOIN kept k USING (table_name, column_name, month)
