-- The vehicle file read by position: the header line, then every line, as text.
SELECT 'region' AS _c0, 'category' AS _c1, 'parameter' AS _c2, 'mode' AS _c3, 'powertrain' AS _c4, 'year' AS _c5, 'unit' AS _c6, 'value' AS _c7
UNION ALL
SELECT region, category, parameter, mode, powertrain, year, unit, value FROM vehicle_stats
