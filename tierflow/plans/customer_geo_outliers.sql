-- Customer lines with missing coordinates or outside the service area.
SELECT source_file, customer_id, lat, lon,
  CASE WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) THEN 'missing' ELSE 'outside' END AS reason
FROM customer_drops
WHERE lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) OR NOT (lat BETWEEN 35 AND 55 AND lon BETWEEN -110 AND -75)
