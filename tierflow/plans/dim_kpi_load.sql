-- The KPI dimension: seven columns, modified date parsed as dd-MM-yy.
SELECT pk_kpi_id, kpi_group, kpi_name, kpi_sequence, source_identifier_key, dw_created_date, CASE WHEN regexp_matches(dw_modified_date, '^[0-9]{2}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(dw_modified_date, 1, 6) || CAST(2000 + CAST(substr(dw_modified_date, 7, 2) AS INTEGER) AS VARCHAR), '%d-%m-%Y') AS DATE) END AS dw_modified_date FROM kpi_dim
