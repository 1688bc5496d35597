-- The key of every row of every checked table, with the row's total where it has one.
SELECT 'silver_trips' AS table_name, 'trip_id' AS column_name, trip_id AS value, total_amount FROM silver_trips
UNION ALL SELECT 'rejected_trips', 'source_record_id', source_record_id, total_amount FROM rejected_trips
UNION ALL SELECT 'fact_trips', 'trip_id', trip_id, total_amount FROM fact_trips
UNION ALL SELECT 'silver_zones', 'location_id', location_id::VARCHAR, NULL FROM silver_zones
UNION ALL SELECT 'dim_zone', 'location_id', location_id::VARCHAR, NULL FROM dim_zone
UNION ALL SELECT 'dim_date', 'date_key', date_key::VARCHAR, NULL FROM dim_date
UNION ALL SELECT 'dim_time', 'time_key', time_key::VARCHAR, NULL FROM dim_time
UNION ALL SELECT unnest(['vendor_codes', 'dim_vendor']), 'vendor_id', vendor_id::VARCHAR, NULL FROM vendor_codes
UNION ALL SELECT unnest(['rate_codes', 'dim_rate_code']), 'rate_code_id', rate_code_id::VARCHAR, NULL FROM rate_codes
UNION ALL
SELECT unnest(['payment_types', 'dim_payment_type']), 'payment_type_id', payment_type_id::VARCHAR, NULL
FROM payment_types
