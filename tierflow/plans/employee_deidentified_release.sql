-- Current employees with traits hidden step by step until five or more share them.
WITH raw_emp AS (SELECT *, emp_id AS r_id, start_date AS r_start, exit_date AS r_exit FROM employee_feed),
emp AS (
  SELECT source_file, arrived_at AS processing_time, CASE WHEN regexp_matches(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS employee_id,
    first_name, last_name,
    CASE WHEN regexp_matches(r_start, '^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}$') THEN CAST(try_strptime(substr(r_start, 1, 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(r_start, 4, 3))) AS VARCHAR), 2, '0') || '-' || CAST(2000 + CAST(substr(r_start, 8, 2) AS INTEGER) AS VARCHAR), '%d-%m-%Y') AS DATE) END AS start_date,
    CASE WHEN regexp_matches(r_exit, '^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}$') THEN CAST(try_strptime(substr(r_exit, 1, 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(r_exit, 4, 3))) AS VARCHAR), 2, '0') || '-' || CAST(2000 + CAST(substr(r_exit, 8, 2) AS INTEGER) AS VARCHAR), '%d-%m-%Y') AS DATE) END AS exit_date,
    title, supervisor, ad_email, business_unit, employee_status, employee_type, pay_zone, employee_classification_type, termination_type, termination_description, department_type, division, dob, state, job_function_description, gender_code, location_code, race_desc, marital_desc, performance_score, current_employee_rating,
    r_id, r_start, r_exit
  FROM raw_emp),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY processing_time DESC, source_file DESC, r_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, r_start DESC NULLS LAST, r_exit DESC NULLS LAST, title DESC NULLS LAST, supervisor DESC NULLS LAST, ad_email DESC NULLS LAST, business_unit DESC NULLS LAST, employee_status DESC NULLS LAST, employee_type DESC NULLS LAST, pay_zone DESC NULLS LAST, employee_classification_type DESC NULLS LAST, termination_type DESC NULLS LAST, termination_description DESC NULLS LAST, department_type DESC NULLS LAST, division DESC NULLS LAST, dob DESC NULLS LAST, state DESC NULLS LAST, job_function_description DESC NULLS LAST, gender_code DESC NULLS LAST, location_code DESC NULLS LAST, race_desc DESC NULLS LAST, marital_desc DESC NULLS LAST, performance_score DESC NULLS LAST, current_employee_rating DESC NULLS LAST) AS rn
    FROM emp WHERE employee_id IS NOT NULL) WHERE rn = 1),
raw_sv AS (SELECT *, employee_id AS r_id, survey_date AS r_date, engagement_score AS r_e, satisfaction_score AS r_s, work_life_balance_score AS r_w FROM survey_feed),
sv AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS employee_id,
    CASE WHEN regexp_matches(regexp_replace(CAST(r_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(r_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END AS survey_date,
    CASE WHEN regexp_matches(regexp_replace(CAST(r_e AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(r_e AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(r_e AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS engagement_score,
    CASE WHEN regexp_matches(regexp_replace(CAST(r_s AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(r_s AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(r_s AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS satisfaction_score,
    CASE WHEN regexp_matches(regexp_replace(CAST(r_w AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(r_w AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(r_w AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS work_life_balance_score,
    arrived_at AS processing_time, source_file, r_id, r_date, r_e, r_s, r_w
  FROM raw_sv),
lsv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY processing_time DESC, source_file DESC, r_id DESC NULLS LAST, r_date DESC NULLS LAST, r_e DESC NULLS LAST, r_s DESC NULLS LAST, r_w DESC NULLS LAST) AS rn
    FROM sv WHERE employee_id IS NOT NULL) WHERE rn = 1),
people AS (
  SELECT trim(department_type, ' ') AS department, state, gender_code AS gender,
    CASE WHEN regexp_matches(dob, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') THEN CAST(CAST(floor(year(try_strptime(dob, '%d-%m-%Y')) / 10) * 10 AS INT) AS VARCHAR) END AS birth_decade,
    performance_score, engagement_score
  FROM cur LEFT JOIN lsv USING (employee_id)),
step0 AS (SELECT department, state, gender, birth_decade, performance_score, engagement_score, count(*) OVER (PARTITION BY department, state, gender, birth_decade) AS sharing FROM people),
rest0 AS (SELECT * FROM step0 WHERE sharing < 5),
step1 AS (SELECT department, state, gender, '*' AS birth_decade, performance_score, engagement_score, count(*) OVER (PARTITION BY department, state, gender) AS sharing FROM rest0),
rest1 AS (SELECT * FROM step1 WHERE sharing < 5),
step2 AS (SELECT department, '*' AS state, gender, '*' AS birth_decade, performance_score, engagement_score, count(*) OVER (PARTITION BY department, gender) AS sharing FROM rest1),
rest2 AS (SELECT * FROM step2 WHERE sharing < 5),
step3 AS (SELECT department, '*' AS state, '*' AS gender, '*' AS birth_decade, performance_score, engagement_score, count(*) OVER (PARTITION BY department) AS sharing FROM rest2),
rest3 AS (SELECT * FROM step3 WHERE sharing < 5),
step4 AS (SELECT '*' AS department, '*' AS state, '*' AS gender, '*' AS birth_decade, performance_score, engagement_score, count(*) OVER (PARTITION BY 1) AS sharing FROM rest3),
rest4 AS (SELECT * FROM step4 WHERE sharing < 5)
SELECT department, state, gender, birth_decade, performance_score, engagement_score FROM step0 WHERE sharing >= 5
UNION ALL
SELECT department, state, gender, birth_decade, performance_score, engagement_score FROM step1 WHERE sharing >= 5
UNION ALL
SELECT department, state, gender, birth_decade, performance_score, engagement_score FROM step2 WHERE sharing >= 5
UNION ALL
SELECT department, state, gender, birth_decade, performance_score, engagement_score FROM step3 WHERE sharing >= 5
UNION ALL
SELECT department, state, gender, birth_decade, performance_score, engagement_score FROM step4 WHERE sharing >= 5
