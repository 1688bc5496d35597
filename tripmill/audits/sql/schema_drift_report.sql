WITH records AS (
    SELECT source_file, try_cast(raw_record AS JSON) AS record, count(*) OVER (PARTITION BY source_file) AS file_records
    FROM bronze_trips
),
entries AS (
    SELECT source_file, file_records, unnest(json_keys(record)) AS raw_key, unnest(json_type(record, '$.*')) AS kind
    FROM records
    WHERE json_type(record) = 'OBJECT'
)
SELECT source_file, raw_key,
    CASE WHEN kind IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
        WHEN kind = 'VARCHAR' THEN 'string' ELSE 'number' END AS value_kind,
    count(*) AS records, count(*) / max(file_records) AS share,
    raw_key IN (
        'VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance', 'RatecodeID',
        'store_and_fwd_flag', 'PULocationID', 'DOLocationID', 'payment_type', 'fare_amount', 'extra', 'mta_tax',
        'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount', 'congestion_surcharge',
        'Airport_fee', 'airport_fee', 'cbd_congestion_fee'
    ) AS is_known
FROM entries
GROUP BY ALL
