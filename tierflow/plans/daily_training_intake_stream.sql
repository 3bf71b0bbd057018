-- Training events, cost and late events per UTC arrival day and program.
WITH raw_tr AS (SELECT *, employee_id AS r_id, training_date AS r_date, training_duration_days AS r_dur, training_cost AS r_cost FROM training_feed),
tr AS (
  SELECT source_file, arrived_at AS processing_time, CASE WHEN regexp_matches(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS employee_id,
    CASE WHEN regexp_matches(r_date, '^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}$') THEN CAST(try_strptime(substr(r_date, 1, 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(r_date, 4, 3))) AS VARCHAR), 2, '0') || '-' || CAST(2000 + CAST(substr(r_date, 8, 2) AS INTEGER) AS VARCHAR), '%d-%m-%Y') AS DATE) END AS training_date,
    training_program_name, training_type, training_outcome, location, trainer,
    CASE WHEN regexp_matches(regexp_replace(CAST(r_dur AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(r_dur AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(r_dur AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS training_duration_days,
    CASE WHEN regexp_matches(regexp_replace(CAST(r_cost AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_replace(CAST(r_cost AS VARCHAR), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END AS training_cost
  FROM raw_tr)
SELECT CAST(processing_time AT TIME ZONE 'UTC' AS DATE) AS arrival_date, training_program_name, count(*) AS events,
  CAST(sum(training_cost) AS DECIMAL(20,2)) AS total_cost,
  count(*) FILTER (WHERE CAST(processing_time AT TIME ZONE 'UTC' AS DATE) - training_date > 30) AS late_events
FROM tr GROUP BY 1, 2
