-- One row per Bronze record and numeric field: whether a value is present, and the number it holds.
WITH fields(column_name, raw_key, other_key, is_whole) AS (
    VALUES
        ('vendor_id', 'VendorID', NULL, true),
        ('passenger_count', 'passenger_count', NULL, true),
        ('trip_distance_miles', 'trip_distance', NULL, false),
        ('rate_code_id', 'RatecodeID', NULL, true),
        ('pickup_location_id', 'PULocationID', NULL, true),
        ('dropoff_location_id', 'DOLocationID', NULL, true),
        ('payment_type_id', 'payment_type', NULL, true),
        ('fare_amount', 'fare_amount', NULL, false),
        ('extra_amount', 'extra', NULL, false),
        ('mta_tax_amount', 'mta_tax', NULL, false),
        ('tip_amount', 'tip_amount', NULL, false),
        ('tolls_amount', 'tolls_amount', NULL, false),
        ('improvement_surcharge_amount', 'improvement_surcharge', NULL, false),
        ('total_amount', 'total_amount', NULL, false),
        ('congestion_surcharge_amount', 'congestion_surcharge', NULL, false),
        ('airport_fee_amount', 'Airport_fee', 'airport_fee', false),
        ('cbd_congestion_fee_amount', 'cbd_congestion_fee', NULL, false)
),
cells AS (
    SELECT source_month, source_file, file_row_number, try_cast(raw_record AS JSON) AS record,
        unnest((SELECT list(fields) FROM fields), recursive := true)
    FROM bronze_trips
),
texts AS (
    SELECT *, coalesce(json_extract_string(record, raw_key), json_extract_string(record, other_key)) AS written,
        CASE WHEN regexp_full_match(written, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *') THEN trim(written) END AS digits
    FROM cells
)
SELECT source_month, source_file, file_row_number, column_name,
    CASE WHEN is_whole THEN try_cast(digits AS DECIMAL(38, 0)) END AS whole,
    CASE WHEN NOT is_whole THEN try_cast(try_cast(digits AS DECIMAL(38, 2)) AS DECIMAL(12, 2)) END AS cents,
    written IS NULL AS is_absent,
    written IS NOT NULL AND whole IS NULL AND cents IS NULL AS has_failed
FROM texts
