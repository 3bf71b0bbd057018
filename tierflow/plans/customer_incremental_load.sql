-- Silver after one run per file: each customer's first file's lines, NULL-id lines once per later run.
WITH ct AS (SELECT source_file, TRY_CAST(customer_id AS INTEGER) AS customer_id, TRY_CAST(tax_id AS DOUBLE) AS tax_id, tax_code, customer_name, state, city, postcode, street, number, unit, region, district, TRY_CAST(lon AS DOUBLE) AS lon, TRY_CAST(lat AS DOUBLE) AS lat, ship_to_address, TRY_CAST(valid_from AS INTEGER) AS valid_from, TRY_CAST(valid_to AS DOUBLE) AS valid_to, TRY_CAST(units_purchased AS DOUBLE) AS units_purchased, TRY_CAST(loyalty_segment AS INTEGER) AS loyalty_segment FROM customer_drops),
files AS (SELECT source_file, row_number() OVER (ORDER BY source_file) AS k, count(*) OVER () AS f FROM (SELECT DISTINCT source_file FROM ct)),
firsts AS (SELECT customer_id, min(source_file) AS first_file FROM ct WHERE customer_id IS NOT NULL GROUP BY 1),
known AS (SELECT ct.* FROM ct JOIN firsts ON ct.customer_id = firsts.customer_id AND ct.source_file = firsts.first_file),
nulls AS (SELECT ct.* FROM ct JOIN files USING (source_file), range(CAST(files.f - files.k + 1 AS BIGINT)) AS r(i) WHERE ct.customer_id IS NULL)
SELECT customer_id, tax_id, tax_code, customer_name, state, city, postcode, street, number, unit, region, district, lon, lat, ship_to_address, valid_from, valid_to, units_purchased, loyalty_segment FROM known
UNION ALL
SELECT customer_id, tax_id, tax_code, customer_name, state, city, postcode, street, number, unit, region, district, lon, lat, ship_to_address, valid_from, valid_to, units_purchased, loyalty_segment FROM nulls
