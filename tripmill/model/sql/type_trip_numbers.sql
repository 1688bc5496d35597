WITH records AS (
    SELECT source_file, file_row_number, bool_or(has_failed) AS has_invalid_numeric,
        map_from_entries(list((column_name, whole))) AS w, map_from_entries(list((column_name, cents))) AS c
    FROM raw_numbers
    GROUP BY ALL
)
SELECT source_file, file_row_number,
    w['vendor_id'] AS vendor_id,
    w['passenger_count'] AS passenger_count,
    c['trip_distance_miles'] AS trip_distance_miles,
    w['rate_code_id'] AS rate_code_id,
    w['pickup_location_id'] AS pickup_location_id,
    w['dropoff_location_id'] AS dropoff_location_id,
    w['payment_type_id'] AS payment_type_id,
    c['fare_amount'] AS fare_amount,
    c['extra_amount'] AS extra_amount,
    c['mta_tax_amount'] AS mta_tax_amount,
    c['tip_amount'] AS tip_amount,
    c['tolls_amount'] AS tolls_amount,
    c['improvement_surcharge_amount'] AS improvement_surcharge_amount,
    c['total_amount'] AS total_amount,
    c['congestion_surcharge_amount'] AS congestion_surcharge_amount,
    c['airport_fee_amount'] AS airport_fee_amount,
    c['cbd_congestion_fee_amount'] AS cbd_congestion_fee_amount,
    has_invalid_numeric
FROM records
