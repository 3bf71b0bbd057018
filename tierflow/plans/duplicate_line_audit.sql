-- Landed files with exactly repeated lines, per feed.
SELECT 'employee_feed' AS table_name, source_file, sum(n) AS lines, count(*) AS distinct_lines, sum(n) - count(*) AS repeated, max(n) AS max_copies FROM (SELECT *, count(*) AS n FROM employee_feed GROUP BY ALL) GROUP BY source_file HAVING sum(n) > count(*)
UNION ALL
SELECT 'training_feed' AS table_name, source_file, sum(n) AS lines, count(*) AS distinct_lines, sum(n) - count(*) AS repeated, max(n) AS max_copies FROM (SELECT *, count(*) AS n FROM training_feed GROUP BY ALL) GROUP BY source_file HAVING sum(n) > count(*)
UNION ALL
SELECT 'survey_feed' AS table_name, source_file, sum(n) AS lines, count(*) AS distinct_lines, sum(n) - count(*) AS repeated, max(n) AS max_copies FROM (SELECT *, count(*) AS n FROM survey_feed GROUP BY ALL) GROUP BY source_file HAVING sum(n) > count(*)
UNION ALL
SELECT 'customer_drops' AS table_name, source_file, sum(n) AS lines, count(*) AS distinct_lines, sum(n) - count(*) AS repeated, max(n) AS max_copies FROM (SELECT *, count(*) AS n FROM customer_drops GROUP BY ALL) GROUP BY source_file HAVING sum(n) > count(*)
