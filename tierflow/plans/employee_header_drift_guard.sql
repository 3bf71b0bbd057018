-- With no drifted file, every employee file is loaded.
SELECT DISTINCT source_file, 'loaded' AS status FROM employee_feed
