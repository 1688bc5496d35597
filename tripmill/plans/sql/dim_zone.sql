-- Zones 1, 132 and 138 are the airports.
SELECT * EXCLUDE (source_file, loaded_at), location_id IN (1, 132, 138) AS is_airport
FROM silver_zones
