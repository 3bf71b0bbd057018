-- KPI facts with int keys, the value truncated to int, ISO dates.
SELECT CASE WHEN regexp_matches(regexp_replace(CAST(fk_kpi_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(fk_kpi_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(fk_kpi_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS fk_kpi_id, CASE WHEN regexp_matches(regexp_replace(CAST(fk_kpi_date_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(fk_kpi_date_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(fk_kpi_date_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS fk_kpi_date_id, CASE WHEN regexp_matches(regexp_replace(CAST(kpi_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(kpi_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(kpi_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS kpi_value, source_integration_id, CASE WHEN regexp_matches(regexp_replace(CAST(dw_created_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(dw_created_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END AS dw_created_date, CASE WHEN regexp_matches(regexp_replace(CAST(dw_modified_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(dw_modified_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END AS dw_modified_date FROM kpi_fact
