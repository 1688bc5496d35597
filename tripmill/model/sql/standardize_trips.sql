WITH flags AS (
    SELECT source_file, file_row_number,
        trim(json_extract_string(try_cast(raw_record AS JSON), 'store_and_fwd_flag'), ' ') AS letter
    FROM bronze_trips
),
trips AS (
    SELECT source_file, file_row_number, vendor_id, pickup_datetime, dropoff_datetime,
        if(passenger_count = 0, NULL, passenger_count) AS passenger_count,
        trip_distance_miles,
        ifnull(rate_code_id, 99) AS rate_code_id,
        if(letter IN ('Y', 'y', 'N', 'n'), letter IN ('Y', 'y'), NULL) AS is_store_and_forward,
        pickup_location_id, dropoff_location_id, payment_type_id, fare_amount,
        ifnull(COLUMNS('^(extra|mta_tax|tip|tolls|improvement_surcharge)_amount$'), 0.00),
        total_amount,
        ifnull(COLUMNS('^(congestion_surcharge|airport_fee|cbd_congestion_fee)_amount$'), 0.00)
    FROM type_trip_numbers
    JOIN parse_trip_times USING (source_file, file_row_number)
    JOIN flags USING (source_file, file_row_number)
)
SELECT source_file, file_row_number,
    md5(concat_ws('|',
        ifnull(vendor_id::VARCHAR, '<null>'),
        ifnull(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S.%f'), '<null>'),
        ifnull(strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S.%f'), '<null>'),
        UNPACK(ifnull(COLUMNS('_(count|miles|code_id|location_id|type_id|amount)$')::VARCHAR, '<null>')),
        ifnull(is_store_and_forward::VARCHAR, '<null>')
    )) AS trip_id,
    md5(source_file || '|' || file_row_number) AS source_record_id,
    * EXCLUDE (source_file, file_row_number)
FROM trips
