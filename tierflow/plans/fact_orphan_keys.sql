-- Per fact foreign key: rows and distinct keys with no dimension row.
SELECT 'kpi_fact.fk_kpi_id' AS fact_column, count(*) AS total_rows, count(*) FILTER (WHERE f.fk_kpi_id IS NULL OR f.fk_kpi_id NOT IN (SELECT pk_kpi_id FROM kpi_dim WHERE pk_kpi_id IS NOT NULL)) AS orphan_rows, count(DISTINCT f.fk_kpi_id) FILTER (WHERE f.fk_kpi_id NOT IN (SELECT pk_kpi_id FROM kpi_dim WHERE pk_kpi_id IS NOT NULL)) AS orphan_keys FROM kpi_fact f
UNION ALL
SELECT 'kpi_fact.fk_kpi_date_id' AS fact_column, count(*) AS total_rows, count(*) FILTER (WHERE f.fk_kpi_date_id IS NULL OR f.fk_kpi_date_id NOT IN (SELECT pk_date_id FROM date_dim WHERE pk_date_id IS NOT NULL)) AS orphan_rows, count(DISTINCT f.fk_kpi_date_id) FILTER (WHERE f.fk_kpi_date_id NOT IN (SELECT pk_date_id FROM date_dim WHERE pk_date_id IS NOT NULL)) AS orphan_keys FROM kpi_fact f
UNION ALL
SELECT 'hr_perf_fact.fk_date_id' AS fact_column, count(*) AS total_rows, count(*) FILTER (WHERE f.fk_date_id IS NULL OR f.fk_date_id NOT IN (SELECT pk_date_id FROM date_dim WHERE pk_date_id IS NOT NULL)) AS orphan_rows, count(DISTINCT f.fk_date_id) FILTER (WHERE f.fk_date_id NOT IN (SELECT pk_date_id FROM date_dim WHERE pk_date_id IS NOT NULL)) AS orphan_keys FROM hr_perf_fact f
UNION ALL
SELECT 'provider_perf_fact.fk_date_id' AS fact_column, count(*) AS total_rows, count(*) FILTER (WHERE f.fk_date_id IS NULL OR f.fk_date_id NOT IN (SELECT pk_date_id FROM date_dim WHERE pk_date_id IS NOT NULL)) AS orphan_rows, count(DISTINCT f.fk_date_id) FILTER (WHERE f.fk_date_id NOT IN (SELECT pk_date_id FROM date_dim WHERE pk_date_id IS NOT NULL)) AS orphan_keys FROM provider_perf_fact f
UNION ALL
SELECT 'provider_perf_fact.fk_service_provider_id' AS fact_column, count(*) AS total_rows, count(*) FILTER (WHERE f.fk_service_provider_id IS NULL OR f.fk_service_provider_id NOT IN (SELECT pk_service_provider_id FROM provider_dim WHERE pk_service_provider_id IS NOT NULL)) AS orphan_rows, count(DISTINCT f.fk_service_provider_id) FILTER (WHERE f.fk_service_provider_id NOT IN (SELECT pk_service_provider_id FROM provider_dim WHERE pk_service_provider_id IS NOT NULL)) AS orphan_keys FROM provider_perf_fact f
