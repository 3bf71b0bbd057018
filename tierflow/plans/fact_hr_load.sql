-- HR performance facts with int keys and decimal(22,7) measures.
SELECT CASE WHEN regexp_matches(regexp_replace(CAST(fk_date_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(fk_date_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(fk_date_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS fk_date_id, attribute_group, attribute, CASE WHEN regexp_matches(regexp_replace(CAST(curr_qtr AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_replace(CAST(curr_qtr AS VARCHAR), '^\s+|\s+$', '', 'g') AS DECIMAL(22,7)) END AS curr_qtr, CASE WHEN regexp_matches(regexp_replace(CAST(ytd AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_replace(CAST(ytd AS VARCHAR), '^\s+|\s+$', '', 'g') AS DECIMAL(22,7)) END AS ytd, CASE WHEN regexp_matches(regexp_replace(CAST(threshold_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(threshold_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(threshold_value AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS threshold_value, CASE WHEN regexp_matches(regexp_replace(CAST(order_seq AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(order_seq AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(order_seq AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS order_seq FROM hr_perf_fact
