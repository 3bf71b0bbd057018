-- The provider dimension typed: six int columns, seven ISO dates, the rest text.
SELECT CASE WHEN regexp_matches(regexp_replace(CAST(pk_service_provider_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(pk_service_provider_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(pk_service_provider_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS pk_service_provider_id, service_provider_type, service_provider_name, CASE WHEN regexp_matches(regexp_replace(CAST(service_provider_rank AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(service_provider_rank AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(service_provider_rank AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS service_provider_rank, service_provider_speciality, CASE WHEN regexp_matches(regexp_replace(CAST(mcrdcrno AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(mcrdcrno AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(mcrdcrno AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS mcrdcrno, doctor_type, remarks, source_key, source_identifier_key, CASE WHEN regexp_matches(regexp_replace(CAST(record_created_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(record_created_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END AS record_created_date, CASE WHEN regexp_matches(regexp_replace(CAST(record_created_by AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(record_created_by AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(record_created_by AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS record_created_by, CASE WHEN regexp_matches(regexp_replace(CAST(record_modified_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(record_modified_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END AS record_modified_date, CASE WHEN regexp_matches(regexp_replace(CAST(record_modified_by AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(record_modified_by AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(record_modified_by AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS record_modified_by, CASE WHEN regexp_matches(regexp_replace(CAST(record_cancelled_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(record_cancelled_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END AS record_cancelled_date, CASE WHEN regexp_matches(regexp_replace(CAST(record_cancelled_by AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(record_cancelled_by AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(record_cancelled_by AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS record_cancelled_by, service_provider_code, CASE WHEN regexp_matches(regexp_replace(CAST(effective_start_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(effective_start_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END AS effective_start_date, CASE WHEN regexp_matches(regexp_replace(CAST(effective_end_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(effective_end_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END AS effective_end_date, CASE WHEN regexp_matches(regexp_replace(CAST(dw_created_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(dw_created_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END AS dw_created_date, CASE WHEN regexp_matches(regexp_replace(CAST(dw_modified_date AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(CAST(dw_modified_date AS VARCHAR), '^\s+|\s+$', '', 'g') AS DATE) END AS dw_modified_date, service_provider_rank_code FROM provider_dim
