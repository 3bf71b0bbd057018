-- Lines checked and broken per employee file and rule.
WITH raw_emp AS (SELECT *, emp_id AS r_id, start_date AS r_start, exit_date AS r_exit FROM employee_feed),
emp AS (
  SELECT source_file, arrived_at AS processing_time, CASE WHEN regexp_matches(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS employee_id,
    first_name, last_name,
    CASE WHEN regexp_matches(r_start, '^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}$') THEN CAST(try_strptime(substr(r_start, 1, 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(r_start, 4, 3))) AS VARCHAR), 2, '0') || '-' || CAST(2000 + CAST(substr(r_start, 8, 2) AS INTEGER) AS VARCHAR), '%d-%m-%Y') AS DATE) END AS start_date,
    CASE WHEN regexp_matches(r_exit, '^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}$') THEN CAST(try_strptime(substr(r_exit, 1, 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(r_exit, 4, 3))) AS VARCHAR), 2, '0') || '-' || CAST(2000 + CAST(substr(r_exit, 8, 2) AS INTEGER) AS VARCHAR), '%d-%m-%Y') AS DATE) END AS exit_date,
    title, supervisor, ad_email, business_unit, employee_status, employee_type, pay_zone, employee_classification_type, termination_type, termination_description, department_type, division, dob, state, job_function_description, gender_code, location_code, race_desc, marital_desc, performance_score, current_employee_rating,
    r_id, r_start, r_exit
  FROM raw_emp)
SELECT source_file, 'valid_date' AS rule, count(*) AS checked,
  count(*) FILTER (WHERE NOT coalesce(start_date > DATE '2018-01-01', false)) AS violations,
  count(*) FILTER (WHERE NOT coalesce(start_date > DATE '2018-01-01', false)) = 0 AS passed
FROM emp GROUP BY 1
UNION ALL
SELECT source_file, 'valid_employee_id', count(*), count(*) FILTER (WHERE employee_id IS NULL),
  count(*) FILTER (WHERE employee_id IS NULL) = 0
FROM emp GROUP BY 1
