WITH keyed AS (
    SELECT *, md5(concat_ws('|',
        ifnull(vendor_id::VARCHAR, '<null>'),
        strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S.%f'),
        strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S.%f'),
        UNPACK(ifnull(COLUMNS('_(count|miles|code_id|location_id|type_id|amount)$')::VARCHAR, '<null>'))
    )) AS old_trip_id
    FROM silver_trips
)
SELECT trip_id, old_trip_id, (count(*) OVER sharing)::INT AS trips_sharing,
    rank() OVER (sharing ORDER BY loaded_at, source_file, file_row_number) > 1 AS was_collapsed, total_amount
FROM keyed
WINDOW sharing AS (PARTITION BY old_trip_id)
