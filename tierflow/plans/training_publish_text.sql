-- Text variant: dd-MM-yyyy date, decimal(22,7) cost, duration as text, lines without an id dropped.
WITH raw_tr AS (SELECT *, employee_id AS r_id, training_date AS r_date, training_cost AS r_cost FROM training_feed),
tt AS (
  SELECT source_file, arrived_at AS processing_time, CASE WHEN regexp_matches(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(regexp_replace(CAST(r_id AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS employee_id,
    CASE WHEN regexp_matches(r_date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') THEN CAST(try_strptime(r_date, '%d-%m-%Y') AS DATE) END AS training_date,
    training_program_name, training_type, training_outcome, location, trainer, training_duration_days,
    CASE WHEN regexp_matches(regexp_replace(CAST(r_cost AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_replace(CAST(r_cost AS VARCHAR), '^\s+|\s+$', '', 'g') AS DECIMAL(22,7)) END AS training_cost
  FROM raw_tr)
SELECT source_file, processing_time, employee_id, training_date, training_program_name, training_type, training_outcome, location, trainer, training_duration_days, training_cost FROM tt WHERE employee_id IS NOT NULL
