-- The newest version of every customer.
WITH ct AS (SELECT source_file, TRY_CAST(customer_id AS INTEGER) AS customer_id, TRY_CAST(tax_id AS DOUBLE) AS tax_id, tax_code, customer_name, state, city, postcode, street, number, unit, region, district, TRY_CAST(lon AS DOUBLE) AS lon, TRY_CAST(lat AS DOUBLE) AS lat, ship_to_address, TRY_CAST(valid_from AS INTEGER) AS valid_from, TRY_CAST(valid_to AS DOUBLE) AS valid_to, TRY_CAST(units_purchased AS DOUBLE) AS units_purchased, TRY_CAST(loyalty_segment AS INTEGER) AS loyalty_segment FROM customer_drops),
latest AS (
  SELECT customer_id, source_file, customer_name, state, city, postcode, ship_to_address, lon, lat, units_purchased, loyalty_segment FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_file DESC, CAST(customer_id AS VARCHAR) DESC NULLS LAST, CAST(tax_id AS VARCHAR) DESC NULLS LAST, CAST(tax_code AS VARCHAR) DESC NULLS LAST, CAST(customer_name AS VARCHAR) DESC NULLS LAST, CAST(state AS VARCHAR) DESC NULLS LAST, CAST(city AS VARCHAR) DESC NULLS LAST, CAST(postcode AS VARCHAR) DESC NULLS LAST, CAST(street AS VARCHAR) DESC NULLS LAST, CAST(number AS VARCHAR) DESC NULLS LAST, CAST(unit AS VARCHAR) DESC NULLS LAST, CAST(region AS VARCHAR) DESC NULLS LAST, CAST(district AS VARCHAR) DESC NULLS LAST, CAST(lon AS VARCHAR) DESC NULLS LAST, CAST(lat AS VARCHAR) DESC NULLS LAST, CAST(ship_to_address AS VARCHAR) DESC NULLS LAST, CAST(valid_from AS VARCHAR) DESC NULLS LAST, CAST(valid_to AS VARCHAR) DESC NULLS LAST, CAST(units_purchased AS VARCHAR) DESC NULLS LAST, CAST(loyalty_segment AS VARCHAR) DESC NULLS LAST) AS rn
    FROM ct WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT * FROM latest
