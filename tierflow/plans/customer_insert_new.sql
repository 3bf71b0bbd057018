-- Old files' lines, plus lines of newer files whose customer id is not there yet.
WITH ct AS (SELECT source_file, TRY_CAST(customer_id AS INTEGER) AS customer_id, TRY_CAST(tax_id AS DOUBLE) AS tax_id, tax_code, customer_name, state, city, postcode, street, number, unit, region, district, TRY_CAST(lon AS DOUBLE) AS lon, TRY_CAST(lat AS DOUBLE) AS lat, ship_to_address, TRY_CAST(valid_from AS INTEGER) AS valid_from, TRY_CAST(valid_to AS DOUBLE) AS valid_to, TRY_CAST(units_purchased AS DOUBLE) AS units_purchased, TRY_CAST(loyalty_segment AS INTEGER) AS loyalty_segment FROM customer_drops),
files AS (SELECT source_file, row_number() OVER (ORDER BY source_file) AS i, count(*) OVER () AS n FROM (SELECT DISTINCT source_file FROM ct)),
old AS (SELECT ct.* FROM ct JOIN files f USING (source_file) WHERE f.i <= f.n // 2),
new AS (SELECT ct.* FROM ct JOIN files f USING (source_file) WHERE f.i > f.n // 2)
SELECT customer_id, tax_id, tax_code, customer_name, state, city, postcode, street, number, unit, region, district, lon, lat, ship_to_address, valid_from, valid_to, units_purchased, loyalty_segment FROM old
UNION ALL
SELECT customer_id, tax_id, tax_code, customer_name, state, city, postcode, street, number, unit, region, district, lon, lat, ship_to_address, valid_from, valid_to, units_purchased, loyalty_segment FROM new WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM old WHERE customer_id IS NOT NULL)
