-- KPI names equal apart from case and white space.
SELECT lower(regexp_replace(regexp_replace(kpi_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normalized_name,
  list_sort(list(pk_kpi_id)) AS kpi_ids, count(*) AS entries
FROM kpi_dim GROUP BY 1 HAVING count(*) >= 2
