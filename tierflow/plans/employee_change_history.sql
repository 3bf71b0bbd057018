-- One row per period in which an employee's tracked attributes stayed the same.
WITH raw_emp AS (SELECT *, emp_id AS r_id, start_date AS r_start, exit_date AS r_exit FROM employee_feed),
emp AS (
  SELECT source_file, arrived_at AS processing_time, CASE WHEN regexp_matches(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS employee_id,
    first_name, last_name,
    CASE WHEN regexp_matches(r_start, '^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}$') THEN CAST(try_strptime(substr(r_start, 1, 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(r_start, 4, 3))) AS VARCHAR), 2, '0') || '-' || CAST(2000 + CAST(substr(r_start, 8, 2) AS INTEGER) AS VARCHAR), '%d-%m-%Y') AS DATE) END AS start_date,
    CASE WHEN regexp_matches(r_exit, '^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}$') THEN CAST(try_strptime(substr(r_exit, 1, 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(r_exit, 4, 3))) AS VARCHAR), 2, '0') || '-' || CAST(2000 + CAST(substr(r_exit, 8, 2) AS INTEGER) AS VARCHAR), '%d-%m-%Y') AS DATE) END AS exit_date,
    title, supervisor, ad_email, business_unit, employee_status, employee_type, pay_zone, employee_classification_type, termination_type, termination_description, department_type, division, dob, state, job_function_description, gender_code, location_code, race_desc, marital_desc, performance_score, current_employee_rating,
    r_id, r_start, r_exit
  FROM raw_emp),
seq AS (
  SELECT *, row_number() OVER w AS n, lag(title) OVER w AS p_title, lag(supervisor) OVER w AS p_supervisor, lag(business_unit) OVER w AS p_business_unit, lag(employee_status) OVER w AS p_employee_status, lag(department_type) OVER w AS p_department_type, lag(division) OVER w AS p_division, lag(pay_zone) OVER w AS p_pay_zone, lag(performance_score) OVER w AS p_performance_score, lag(exit_date) OVER w AS p_exit_date
  FROM emp WHERE employee_id IS NOT NULL
  WINDOW w AS (PARTITION BY employee_id ORDER BY processing_time, source_file, r_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, r_start NULLS FIRST, r_exit NULLS FIRST, title NULLS FIRST, supervisor NULLS FIRST, ad_email NULLS FIRST, business_unit NULLS FIRST, employee_status NULLS FIRST, employee_type NULLS FIRST, pay_zone NULLS FIRST, employee_classification_type NULLS FIRST, termination_type NULLS FIRST, termination_description NULLS FIRST, department_type NULLS FIRST, division NULLS FIRST, dob NULLS FIRST, state NULLS FIRST, job_function_description NULLS FIRST, gender_code NULLS FIRST, location_code NULLS FIRST, race_desc NULLS FIRST, marital_desc NULLS FIRST, performance_score NULLS FIRST, current_employee_rating NULLS FIRST)),
starts AS (SELECT * FROM seq WHERE n = 1 OR title IS DISTINCT FROM p_title OR supervisor IS DISTINCT FROM p_supervisor OR business_unit IS DISTINCT FROM p_business_unit OR employee_status IS DISTINCT FROM p_employee_status OR department_type IS DISTINCT FROM p_department_type OR division IS DISTINCT FROM p_division OR pay_zone IS DISTINCT FROM p_pay_zone OR performance_score IS DISTINCT FROM p_performance_score OR exit_date IS DISTINCT FROM p_exit_date),
versions AS (
  SELECT employee_id, CAST(row_number() OVER v AS INTEGER) AS version, processing_time AS valid_from,
    lead(processing_time) OVER v AS valid_to, title, supervisor, business_unit, employee_status, department_type, division, pay_zone, performance_score, exit_date
  FROM starts WINDOW v AS (PARTITION BY employee_id ORDER BY n))
SELECT employee_id, version, valid_from, valid_to, valid_to IS NULL AS is_current, title, supervisor, business_unit, employee_status, department_type, division, pay_zone, performance_score, exit_date FROM versions
