-- Survey loads that replaced a survey with an older one.
WITH raw_sv AS (SELECT *, employee_id AS r_id, survey_date AS r_date, engagement_score AS r_e, satisfaction_score AS r_s, work_life_balance_score AS r_w FROM survey_feed),
sv AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS employee_id,
    CASE WHEN regexp_matches(regexp_replace(CAST(r_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(r_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END AS survey_date,
    CASE WHEN regexp_matches(regexp_replace(CAST(r_e AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(r_e AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(r_e AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS engagement_score,
    CASE WHEN regexp_matches(regexp_replace(CAST(r_s AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(r_s AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(r_s AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS satisfaction_score,
    CASE WHEN regexp_matches(regexp_replace(CAST(r_w AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(r_w AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(r_w AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS work_life_balance_score,
    arrived_at AS processing_time, source_file, r_id, r_date, r_e, r_s, r_w
  FROM raw_sv),
seq AS (
  SELECT *, lag(survey_date) OVER (PARTITION BY employee_id ORDER BY processing_time, source_file, r_id NULLS FIRST, r_date NULLS FIRST, r_e NULLS FIRST, r_s NULLS FIRST, r_w NULLS FIRST) AS previous_survey_date
  FROM sv WHERE employee_id IS NOT NULL)
SELECT employee_id, source_file, processing_time, survey_date, previous_survey_date FROM seq
WHERE survey_date < previous_survey_date
