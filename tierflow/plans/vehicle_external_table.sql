-- The vehicle files as a table of text columns.
SELECT region, category, parameter, mode, powertrain, year, unit, value FROM vehicle_stats
