-- Engagement before and after training per program, by comparing every event with every survey of its employee.
WITH raw_tr AS (SELECT *, employee_id AS r_id, training_date AS r_date, training_duration_days AS r_dur, training_cost AS r_cost FROM training_feed),
tr AS (
  SELECT source_file, arrived_at AS processing_time, CASE WHEN regexp_matches(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS employee_id,
    CASE WHEN regexp_matches(r_date, '^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}$') THEN CAST(try_strptime(substr(r_date, 1, 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(r_date, 4, 3))) AS VARCHAR), 2, '0') || '-' || CAST(2000 + CAST(substr(r_date, 8, 2) AS INTEGER) AS VARCHAR), '%d-%m-%Y') AS DATE) END AS training_date,
    training_program_name, training_type, training_outcome, location, trainer,
    CASE WHEN regexp_matches(regexp_replace(CAST(r_dur AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(r_dur AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(r_dur AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS training_duration_days,
    CASE WHEN regexp_matches(regexp_replace(CAST(r_cost AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_replace(CAST(r_cost AS VARCHAR), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END AS training_cost
  FROM raw_tr),
raw_sv AS (SELECT *, employee_id AS r_id, survey_date AS r_date, engagement_score AS r_e, satisfaction_score AS r_s, work_life_balance_score AS r_w FROM survey_feed),
sv AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS employee_id,
    CASE WHEN regexp_matches(regexp_replace(CAST(r_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(r_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END AS survey_date,
    CASE WHEN regexp_matches(regexp_replace(CAST(r_e AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(r_e AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(r_e AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS engagement_score,
    CASE WHEN regexp_matches(regexp_replace(CAST(r_s AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(r_s AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(r_s AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS satisfaction_score,
    CASE WHEN regexp_matches(regexp_replace(CAST(r_w AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(r_w AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(r_w AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS work_life_balance_score,
    arrived_at AS processing_time, source_file, r_id, r_date, r_e, r_s, r_w
  FROM raw_sv),
events AS (SELECT DISTINCT employee_id, training_program_name, training_date FROM tr WHERE employee_id IS NOT NULL AND training_date IS NOT NULL),
surveys AS (
  SELECT * FROM sv WHERE employee_id IS NOT NULL AND survey_date IS NOT NULL AND engagement_score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY employee_id, survey_date ORDER BY processing_time DESC, source_file DESC, r_id DESC NULLS LAST, r_date DESC NULLS LAST, r_e DESC NULLS LAST, r_s DESC NULLS LAST, r_w DESC NULLS LAST) = 1),
measured AS (
  SELECT e.training_program_name, e.employee_id, e.training_date,
    max_by(engagement_score, survey_date) FILTER (survey_date < training_date) AS b, min_by(engagement_score, survey_date) FILTER (survey_date > training_date) AS a
  FROM events AS e LEFT JOIN surveys AS s ON e.employee_id = s.employee_id GROUP BY ALL)
SELECT training_program_name, count(*) AS events, count(a - b) AS measured, count(*) FILTER (a > b) AS improved, count(*) FILTER (a < b) AS worsened, avg(a - b) AS avg_change
FROM measured GROUP BY 1
