-- Per converted raw column: non-NULL values and how many fail to convert.
SELECT 'employee_feed' AS table_name, 'emp_id' AS column_name, count(emp_id) AS non_null, count(*) FILTER (WHERE emp_id IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(emp_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(emp_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(emp_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS failed, min(emp_id) FILTER (WHERE emp_id IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(emp_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(emp_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(emp_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS first_failure FROM employee_feed
UNION ALL
SELECT 'employee_feed' AS table_name, 'start_date' AS column_name, count(start_date) AS non_null, count(*) FILTER (WHERE start_date IS NOT NULL AND (CASE WHEN regexp_matches(start_date, '^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}$') THEN CAST(try_strptime(substr(start_date, 1, 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(start_date, 4, 3))) AS VARCHAR), 2, '0') || '-' || CAST(2000 + CAST(substr(start_date, 8, 2) AS INTEGER) AS VARCHAR), '%d-%m-%Y') AS DATE) END) IS NULL) AS failed, min(start_date) FILTER (WHERE start_date IS NOT NULL AND (CASE WHEN regexp_matches(start_date, '^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}$') THEN CAST(try_strptime(substr(start_date, 1, 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(start_date, 4, 3))) AS VARCHAR), 2, '0') || '-' || CAST(2000 + CAST(substr(start_date, 8, 2) AS INTEGER) AS VARCHAR), '%d-%m-%Y') AS DATE) END) IS NULL) AS first_failure FROM employee_feed
UNION ALL
SELECT 'employee_feed' AS table_name, 'exit_date' AS column_name, count(exit_date) AS non_null, count(*) FILTER (WHERE exit_date IS NOT NULL AND (CASE WHEN regexp_matches(exit_date, '^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}$') THEN CAST(try_strptime(substr(exit_date, 1, 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(exit_date, 4, 3))) AS VARCHAR), 2, '0') || '-' || CAST(2000 + CAST(substr(exit_date, 8, 2) AS INTEGER) AS VARCHAR), '%d-%m-%Y') AS DATE) END) IS NULL) AS failed, min(exit_date) FILTER (WHERE exit_date IS NOT NULL AND (CASE WHEN regexp_matches(exit_date, '^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}$') THEN CAST(try_strptime(substr(exit_date, 1, 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(exit_date, 4, 3))) AS VARCHAR), 2, '0') || '-' || CAST(2000 + CAST(substr(exit_date, 8, 2) AS INTEGER) AS VARCHAR), '%d-%m-%Y') AS DATE) END) IS NULL) AS first_failure FROM employee_feed
UNION ALL
SELECT 'training_feed' AS table_name, 'employee_id' AS column_name, count(employee_id) AS non_null, count(*) FILTER (WHERE employee_id IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(employee_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(employee_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(employee_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS failed, min(employee_id) FILTER (WHERE employee_id IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(employee_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(employee_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(employee_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS first_failure FROM training_feed
UNION ALL
SELECT 'training_feed' AS table_name, 'training_date' AS column_name, count(training_date) AS non_null, count(*) FILTER (WHERE training_date IS NOT NULL AND (CASE WHEN regexp_matches(training_date, '^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}$') THEN CAST(try_strptime(substr(training_date, 1, 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(training_date, 4, 3))) AS VARCHAR), 2, '0') || '-' || CAST(2000 + CAST(substr(training_date, 8, 2) AS INTEGER) AS VARCHAR), '%d-%m-%Y') AS DATE) END) IS NULL) AS failed, min(training_date) FILTER (WHERE training_date IS NOT NULL AND (CASE WHEN regexp_matches(training_date, '^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}$') THEN CAST(try_strptime(substr(training_date, 1, 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(training_date, 4, 3))) AS VARCHAR), 2, '0') || '-' || CAST(2000 + CAST(substr(training_date, 8, 2) AS INTEGER) AS VARCHAR), '%d-%m-%Y') AS DATE) END) IS NULL) AS first_failure FROM training_feed
UNION ALL
SELECT 'training_feed' AS table_name, 'training_duration_days' AS column_name, count(training_duration_days) AS non_null, count(*) FILTER (WHERE training_duration_days IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(training_duration_days AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(training_duration_days AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(training_duration_days AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS failed, min(training_duration_days) FILTER (WHERE training_duration_days IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(training_duration_days AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(training_duration_days AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(training_duration_days AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS first_failure FROM training_feed
UNION ALL
SELECT 'training_feed' AS table_name, 'training_cost' AS column_name, count(training_cost) AS non_null, count(*) FILTER (WHERE training_cost IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(training_cost AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_replace(CAST(training_cost AS VARCHAR), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END) IS NULL) AS failed, min(training_cost) FILTER (WHERE training_cost IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(training_cost AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_replace(CAST(training_cost AS VARCHAR), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END) IS NULL) AS first_failure FROM training_feed
UNION ALL
SELECT 'survey_feed' AS table_name, 'employee_id' AS column_name, count(employee_id) AS non_null, count(*) FILTER (WHERE employee_id IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(employee_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(employee_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(employee_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS failed, min(employee_id) FILTER (WHERE employee_id IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(employee_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(employee_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(employee_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS first_failure FROM survey_feed
UNION ALL
SELECT 'survey_feed' AS table_name, 'survey_date' AS column_name, count(survey_date) AS non_null, count(*) FILTER (WHERE survey_date IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(survey_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(survey_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END) IS NULL) AS failed, min(survey_date) FILTER (WHERE survey_date IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(survey_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(survey_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END) IS NULL) AS first_failure FROM survey_feed
UNION ALL
SELECT 'survey_feed' AS table_name, 'engagement_score' AS column_name, count(engagement_score) AS non_null, count(*) FILTER (WHERE engagement_score IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(engagement_score AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(engagement_score AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(engagement_score AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS failed, min(engagement_score) FILTER (WHERE engagement_score IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(engagement_score AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(engagement_score AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(engagement_score AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS first_failure FROM survey_feed
UNION ALL
SELECT 'survey_feed' AS table_name, 'satisfaction_score' AS column_name, count(satisfaction_score) AS non_null, count(*) FILTER (WHERE satisfaction_score IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(satisfaction_score AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(satisfaction_score AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(satisfaction_score AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS failed, min(satisfaction_score) FILTER (WHERE satisfaction_score IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(satisfaction_score AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(satisfaction_score AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(satisfaction_score AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS first_failure FROM survey_feed
UNION ALL
SELECT 'survey_feed' AS table_name, 'work_life_balance_score' AS column_name, count(work_life_balance_score) AS non_null, count(*) FILTER (WHERE work_life_balance_score IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(work_life_balance_score AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(work_life_balance_score AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(work_life_balance_score AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS failed, min(work_life_balance_score) FILTER (WHERE work_life_balance_score IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(work_life_balance_score AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(work_life_balance_score AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(work_life_balance_score AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS first_failure FROM survey_feed
UNION ALL
SELECT 'kpi_fact' AS table_name, 'kpi_value' AS column_name, count(kpi_value) AS non_null, count(*) FILTER (WHERE kpi_value IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(kpi_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(kpi_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(kpi_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS failed, min(kpi_value) FILTER (WHERE kpi_value IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(kpi_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(kpi_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(kpi_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS first_failure FROM kpi_fact
UNION ALL
SELECT 'kpi_fact' AS table_name, 'dw_created_date' AS column_name, count(dw_created_date) AS non_null, count(*) FILTER (WHERE dw_created_date IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(dw_created_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(dw_created_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END) IS NULL) AS failed, min(dw_created_date) FILTER (WHERE dw_created_date IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(dw_created_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(dw_created_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END) IS NULL) AS first_failure FROM kpi_fact
UNION ALL
SELECT 'kpi_fact' AS table_name, 'dw_modified_date' AS column_name, count(dw_modified_date) AS non_null, count(*) FILTER (WHERE dw_modified_date IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(dw_modified_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(dw_modified_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END) IS NULL) AS failed, min(dw_modified_date) FILTER (WHERE dw_modified_date IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(dw_modified_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(dw_modified_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END) IS NULL) AS first_failure FROM kpi_fact
UNION ALL
SELECT 'hr_perf_fact' AS table_name, 'curr_qtr' AS column_name, count(curr_qtr) AS non_null, count(*) FILTER (WHERE curr_qtr IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(curr_qtr AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_replace(CAST(curr_qtr AS VARCHAR), '^\s+|\s+$', '', 'g') AS DECIMAL(22,7)) END) IS NULL) AS failed, min(curr_qtr) FILTER (WHERE curr_qtr IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(curr_qtr AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_replace(CAST(curr_qtr AS VARCHAR), '^\s+|\s+$', '', 'g') AS DECIMAL(22,7)) END) IS NULL) AS first_failure FROM hr_perf_fact
UNION ALL
SELECT 'hr_perf_fact' AS table_name, 'ytd' AS column_name, count(ytd) AS non_null, count(*) FILTER (WHERE ytd IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(ytd AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_replace(CAST(ytd AS VARCHAR), '^\s+|\s+$', '', 'g') AS DECIMAL(22,7)) END) IS NULL) AS failed, min(ytd) FILTER (WHERE ytd IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(ytd AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_replace(CAST(ytd AS VARCHAR), '^\s+|\s+$', '', 'g') AS DECIMAL(22,7)) END) IS NULL) AS first_failure FROM hr_perf_fact
UNION ALL
SELECT 'hr_perf_fact' AS table_name, 'threshold_value' AS column_name, count(threshold_value) AS non_null, count(*) FILTER (WHERE threshold_value IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(threshold_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(threshold_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(threshold_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS failed, min(threshold_value) FILTER (WHERE threshold_value IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(threshold_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(threshold_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(threshold_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS first_failure FROM hr_perf_fact
UNION ALL
SELECT 'hr_perf_fact' AS table_name, 'order_seq' AS column_name, count(order_seq) AS non_null, count(*) FILTER (WHERE order_seq IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(order_seq AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(order_seq AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(order_seq AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS failed, min(order_seq) FILTER (WHERE order_seq IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(order_seq AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(order_seq AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(order_seq AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS first_failure FROM hr_perf_fact
UNION ALL
SELECT 'provider_perf_fact' AS table_name, 'curr_value' AS column_name, count(curr_value) AS non_null, count(*) FILTER (WHERE curr_value IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(curr_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_replace(CAST(curr_value AS VARCHAR), '^\s+|\s+$', '', 'g') AS DECIMAL(22,2)) END) IS NULL) AS failed, min(curr_value) FILTER (WHERE curr_value IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(curr_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_replace(CAST(curr_value AS VARCHAR), '^\s+|\s+$', '', 'g') AS DECIMAL(22,2)) END) IS NULL) AS first_failure FROM provider_perf_fact
UNION ALL
SELECT 'provider_perf_fact' AS table_name, 'prior_value' AS column_name, count(prior_value) AS non_null, count(*) FILTER (WHERE prior_value IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(prior_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_replace(CAST(prior_value AS VARCHAR), '^\s+|\s+$', '', 'g') AS DECIMAL(22,2)) END) IS NULL) AS failed, min(prior_value) FILTER (WHERE prior_value IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(prior_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_replace(CAST(prior_value AS VARCHAR), '^\s+|\s+$', '', 'g') AS DECIMAL(22,2)) END) IS NULL) AS first_failure FROM provider_perf_fact
UNION ALL
SELECT 'provider_perf_fact' AS table_name, 'threshold_value' AS column_name, count(threshold_value) AS non_null, count(*) FILTER (WHERE threshold_value IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(threshold_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(threshold_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(threshold_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS failed, min(threshold_value) FILTER (WHERE threshold_value IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(threshold_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(threshold_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(threshold_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS first_failure FROM provider_perf_fact
UNION ALL
SELECT 'provider_perf_fact' AS table_name, 'order_seq' AS column_name, count(order_seq) AS non_null, count(*) FILTER (WHERE order_seq IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(order_seq AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(order_seq AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(order_seq AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS failed, min(order_seq) FILTER (WHERE order_seq IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(order_seq AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(order_seq AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(order_seq AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) IS NULL) AS first_failure FROM provider_perf_fact
