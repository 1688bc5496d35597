SELECT trip_id,
    strftime(pickup_datetime, '%Y%m%d')::BIGINT AS pickup_date_key,
    strftime(pickup_datetime, '%H%M')::BIGINT AS pickup_time_key,
    strftime(dropoff_datetime, '%Y%m%d')::BIGINT AS dropoff_date_key,
    strftime(dropoff_datetime, '%H%M')::BIGINT AS dropoff_time_key,
    COLUMNS('_location_id$')::BIGINT,
    if(vendor_id IN (SELECT vendor_id FROM vendor_codes), vendor_id, -1)::BIGINT AS vendor_id,
    if(payment_type_id IN (SELECT payment_type_id FROM payment_types), payment_type_id, -1)::BIGINT AS payment_type_id,
    if(rate_code_id IN (SELECT rate_code_id FROM rate_codes), rate_code_id, -1)::BIGINT AS rate_code_id,
    COLUMNS('_datetime$'), is_store_and_forward, COLUMNS('_(count|miles|minutes)$'),
    COLUMNS(lambda name: name LIKE '%_amount' AND name <> 'total_amount'), total_amount,
    source_month, source_file, loaded_at
FROM silver_trips
