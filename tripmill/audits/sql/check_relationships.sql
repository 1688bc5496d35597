WITH used AS (
    UNPIVOT (SELECT trip_id, source_month, COLUMNS('_key$|(location|vendor|type|code)_id$') FROM fact_trips)
    ON COLUMNS(* EXCLUDE (trip_id, source_month)) INTO NAME column_name VALUE missing_key
),
parents(column_name, missing_key) AS (
    SELECT unnest(['pickup_date_key', 'dropoff_date_key']), date_key FROM dim_date
    UNION ALL SELECT unnest(['pickup_time_key', 'dropoff_time_key']), time_key FROM dim_time
    UNION ALL SELECT unnest(['pickup_location_id', 'dropoff_location_id']), location_id FROM dim_zone
    UNION ALL SELECT * FROM listed_codes
)
SELECT trip_id, column_name, missing_key, source_month
FROM used ANTI JOIN parents USING (column_name, missing_key)
