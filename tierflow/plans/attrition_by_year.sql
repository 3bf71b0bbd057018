-- Exits per year against the headcount at the start of the year.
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
years AS (SELECT year(exit_date) AS year, count(*) AS exits FROM cur WHERE exit_date IS NOT NULL GROUP BY 1),
heads AS (
  SELECT y.year, count(c.employee_id) AS headcount_start
  FROM years y LEFT JOIN cur c
    ON c.start_date < make_date(y.year, 1, 1)
   AND (c.exit_date IS NULL OR c.exit_date >= make_date(y.year, 1, 1))
  GROUP BY y.year)
SELECT CAST(y.year AS INTEGER) AS year, y.exits, h.headcount_start,
  CASE WHEN h.headcount_start <> 0 THEN y.exits / h.headcount_start END AS attrition_rate
FROM years y JOIN heads h USING (year)
