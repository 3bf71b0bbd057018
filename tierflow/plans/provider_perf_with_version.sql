-- Each provider reading with the speciality and rank of the version in effect on its date.
WITH fp AS (SELECT *, row_number() OVER () AS rid FROM (SELECT CASE WHEN regexp_matches(regexp_replace(CAST(fk_service_provider_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(fk_service_provider_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(fk_service_provider_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS fk_service_provider_id, CASE WHEN regexp_matches(regexp_replace(CAST(fk_date_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(fk_date_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(fk_date_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS fk_date_id, CASE WHEN regexp_matches(regexp_replace(CAST(curr_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_replace(CAST(curr_value AS VARCHAR), '^\s+|\s+$', '', 'g') AS DECIMAL(22,2)) END AS curr_value, CASE WHEN regexp_matches(regexp_replace(CAST(prior_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_replace(CAST(prior_value AS VARCHAR), '^\s+|\s+$', '', 'g') AS DECIMAL(22,2)) END AS prior_value, CASE WHEN regexp_matches(regexp_replace(CAST(threshold_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(threshold_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(threshold_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS threshold_value, CASE WHEN regexp_matches(regexp_replace(CAST(order_seq AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(order_seq AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(order_seq AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS order_seq FROM provider_perf_fact)), dp AS (SELECT CASE WHEN regexp_matches(regexp_replace(CAST(pk_service_provider_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(pk_service_provider_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(pk_service_provider_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS pk_service_provider_id, service_provider_type, service_provider_name, CASE WHEN regexp_matches(regexp_replace(CAST(service_provider_rank AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(service_provider_rank AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(service_provider_rank AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS service_provider_rank, service_provider_speciality, CASE WHEN regexp_matches(regexp_replace(CAST(mcrdcrno AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(mcrdcrno AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(mcrdcrno AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS mcrdcrno, doctor_type, remarks, source_key, source_identifier_key, CASE WHEN regexp_matches(regexp_replace(CAST(record_created_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(record_created_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END AS record_created_date, CASE WHEN regexp_matches(regexp_replace(CAST(record_created_by AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(record_created_by AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(record_created_by AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS record_created_by, CASE WHEN regexp_matches(regexp_replace(CAST(record_modified_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(record_modified_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END AS record_modified_date, CASE WHEN regexp_matches(regexp_replace(CAST(record_modified_by AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(record_modified_by AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(record_modified_by AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS record_modified_by, CASE WHEN regexp_matches(regexp_replace(CAST(record_cancelled_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(record_cancelled_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END AS record_cancelled_date, CASE WHEN regexp_matches(regexp_replace(CAST(record_cancelled_by AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(record_cancelled_by AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(record_cancelled_by AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS record_cancelled_by, service_provider_code, CASE WHEN regexp_matches(regexp_replace(CAST(effective_start_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(effective_start_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END AS effective_start_date, CASE WHEN regexp_matches(regexp_replace(CAST(effective_end_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(effective_end_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END AS effective_end_date, CASE WHEN regexp_matches(regexp_replace(CAST(dw_created_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(dw_created_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END AS dw_created_date, CASE WHEN regexp_matches(regexp_replace(CAST(dw_modified_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(dw_modified_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END AS dw_modified_date, service_provider_rank_code FROM provider_dim), dd AS (SELECT CASE WHEN regexp_matches(regexp_replace(CAST(pk_date_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(pk_date_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(pk_date_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS pk_date_id, full_date, CASE WHEN regexp_matches(regexp_replace(CAST(day AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(day AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(day AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS day, CASE WHEN regexp_matches(regexp_replace(CAST(day_of_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(day_of_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(day_of_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS day_of_year, day_name, CASE WHEN regexp_matches(regexp_replace(CAST(week_of_month AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(week_of_month AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(week_of_month AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS week_of_month, CASE WHEN regexp_matches(regexp_replace(CAST(week_of_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(week_of_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(week_of_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS week_of_year, month_name, CASE WHEN regexp_matches(regexp_replace(CAST(cal_quarter AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(cal_quarter AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(cal_quarter AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS cal_quarter, CASE WHEN regexp_matches(regexp_replace(CAST(cal_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(cal_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(cal_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS cal_year, CASE WHEN regexp_matches(regexp_replace(CAST(fiscal_month AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(fiscal_month AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(fiscal_month AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS fiscal_month, CASE WHEN regexp_matches(regexp_replace(CAST(fiscal_quarter AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(fiscal_quarter AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(fiscal_quarter AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS fiscal_quarter, CASE WHEN regexp_matches(regexp_replace(CAST(fiscal_week AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(fiscal_week AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(fiscal_week AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS fiscal_week, CASE WHEN regexp_matches(regexp_replace(CAST(fiscal_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(fiscal_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(fiscal_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS fiscal_year, CASE WHEN regexp_matches(regexp_replace(CAST(yearmonthno AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(yearmonthno AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(yearmonthno AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS yearmonthno, is_weekend FROM date_dim),
facts AS (
  SELECT fp.rid, fp.fk_service_provider_id AS provider_id, fp.fk_date_id, dd.full_date AS reading_date, fp.curr_value, code.service_provider_code
  FROM fp LEFT JOIN dd ON fp.fk_date_id = dd.pk_date_id
  LEFT JOIN dp AS code ON code.pk_service_provider_id = fp.fk_service_provider_id),
matched AS (
  SELECT f.*, v.pk_service_provider_id AS version_id, v.service_provider_speciality AS speciality, v.service_provider_rank_code AS rank_code,
    row_number() OVER (PARTITION BY f.rid ORDER BY v.effective_start_date DESC NULLS LAST, v.pk_service_provider_id DESC NULLS LAST) AS rn
  FROM facts f LEFT JOIN dp v ON v.service_provider_code = f.service_provider_code
    AND v.effective_start_date <= f.reading_date AND f.reading_date <= v.effective_end_date
    AND (v.record_cancelled_date IS NULL OR v.record_cancelled_date > f.reading_date))
SELECT provider_id, fk_date_id, reading_date, curr_value, service_provider_code, version_id, speciality, rank_code
FROM matched WHERE rn = 1
