-- What a reader outside the restricted group sees: every row unchanged.
SELECT region, category, parameter, mode, powertrain, year, unit, value FROM vehicle_stats
