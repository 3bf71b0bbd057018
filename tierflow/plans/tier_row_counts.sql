-- Rows of every tier table: each equals its extract's row count.
SELECT 'dim_date' AS table_name, 'bronze' AS tier, count(*) AS row_count FROM date_dim
UNION ALL
SELECT 'dim_date' AS table_name, 'silver' AS tier, count(*) AS row_count FROM date_dim
UNION ALL
SELECT 'dim_date' AS table_name, 'gold' AS tier, count(*) AS row_count FROM date_dim
UNION ALL
SELECT 'dim_kpi' AS table_name, 'bronze' AS tier, count(*) AS row_count FROM kpi_dim
UNION ALL
SELECT 'dim_kpi' AS table_name, 'silver' AS tier, count(*) AS row_count FROM kpi_dim
UNION ALL
SELECT 'dim_kpi' AS table_name, 'gold' AS tier, count(*) AS row_count FROM kpi_dim
UNION ALL
SELECT 'dim_provider' AS table_name, 'bronze' AS tier, count(*) AS row_count FROM provider_dim
UNION ALL
SELECT 'dim_provider' AS table_name, 'silver' AS tier, count(*) AS row_count FROM provider_dim
UNION ALL
SELECT 'dim_provider' AS table_name, 'gold' AS tier, count(*) AS row_count FROM provider_dim
UNION ALL
SELECT 'fact_hr' AS table_name, 'bronze' AS tier, count(*) AS row_count FROM hr_perf_fact
UNION ALL
SELECT 'fact_hr' AS table_name, 'silver' AS tier, count(*) AS row_count FROM hr_perf_fact
UNION ALL
SELECT 'fact_hr' AS table_name, 'gold' AS tier, count(*) AS row_count FROM hr_perf_fact
UNION ALL
SELECT 'fact_kpi' AS table_name, 'bronze' AS tier, count(*) AS row_count FROM kpi_fact
UNION ALL
SELECT 'fact_kpi' AS table_name, 'silver' AS tier, count(*) AS row_count FROM kpi_fact
UNION ALL
SELECT 'fact_kpi' AS table_name, 'gold' AS tier, count(*) AS row_count FROM kpi_fact
UNION ALL
SELECT 'fact_provider' AS table_name, 'bronze' AS tier, count(*) AS row_count FROM provider_perf_fact
UNION ALL
SELECT 'fact_provider' AS table_name, 'silver' AS tier, count(*) AS row_count FROM provider_perf_fact
UNION ALL
SELECT 'fact_provider' AS table_name, 'gold' AS tier, count(*) AS row_count FROM provider_perf_fact
