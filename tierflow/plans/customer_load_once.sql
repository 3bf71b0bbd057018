-- Every landed customer line once, with the declared types.
WITH ct AS (SELECT source_file, TRY_CAST(customer_id AS INTEGER) AS customer_id, TRY_CAST(tax_id AS DOUBLE) AS tax_id, tax_code, customer_name, state, city, postcode, street, number, unit, region, district, TRY_CAST(lon AS DOUBLE) AS lon, TRY_CAST(lat AS DOUBLE) AS lat, ship_to_address, TRY_CAST(valid_from AS INTEGER) AS valid_from, TRY_CAST(valid_to AS DOUBLE) AS valid_to, TRY_CAST(units_purchased AS DOUBLE) AS units_purchased, TRY_CAST(loyalty_segment AS INTEGER) AS loyalty_segment FROM customer_drops)
SELECT source_file, customer_id, tax_id, tax_code, customer_name, state, city, postcode, street, number, unit, region, district, lon, lat, ship_to_address, valid_from, valid_to, units_purchased, loyalty_segment FROM ct
