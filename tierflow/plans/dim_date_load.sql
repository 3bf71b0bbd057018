-- The date dimension with twelve calendar and fiscal columns as int.
SELECT CASE WHEN regexp_matches(regexp_replace(CAST(pk_date_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(pk_date_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(pk_date_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS pk_date_id, full_date, CASE WHEN regexp_matches(regexp_replace(CAST(day AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(day AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(day AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS day, CASE WHEN regexp_matches(regexp_replace(CAST(day_of_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(day_of_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(day_of_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS day_of_year, day_name, CASE WHEN regexp_matches(regexp_replace(CAST(week_of_month AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(week_of_month AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(week_of_month AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS week_of_month, CASE WHEN regexp_matches(regexp_replace(CAST(week_of_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(week_of_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(week_of_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS week_of_year, month_name, CASE WHEN regexp_matches(regexp_replace(CAST(cal_quarter AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(cal_quarter AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(cal_quarter AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS cal_quarter, CASE WHEN regexp_matches(regexp_replace(CAST(cal_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(cal_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(cal_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS cal_year, CASE WHEN regexp_matches(regexp_replace(CAST(fiscal_month AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(fiscal_month AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(fiscal_month AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS fiscal_month, CASE WHEN regexp_matches(regexp_replace(CAST(fiscal_quarter AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(fiscal_quarter AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(fiscal_quarter AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS fiscal_quarter, CASE WHEN regexp_matches(regexp_replace(CAST(fiscal_week AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(fiscal_week AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(fiscal_week AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS fiscal_week, CASE WHEN regexp_matches(regexp_replace(CAST(fiscal_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(fiscal_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(fiscal_year AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS fiscal_year, CASE WHEN regexp_matches(regexp_replace(CAST(yearmonthno AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(yearmonthno AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(yearmonthno AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS yearmonthno, is_weekend FROM date_dim
