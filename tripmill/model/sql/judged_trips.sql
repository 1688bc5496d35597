-- Each standardized record with the list of all rules it breaks, in order of precedence.
SELECT s.* EXCLUDE (source_file, file_row_number), t.trip_duration_minutes, n.has_invalid_numeric,
    b.source_month, source_file, file_row_number, b.loaded_at,
    [rule.key FOR rule IN map_entries(MAP {
        'invalid_numeric': n.has_invalid_numeric,
        'missing_timestamp': t.trip_duration_minutes IS NULL,
        'pickup_outside_source_month': strftime(s.pickup_datetime, '%Y-%m') <> b.source_month,
        'non_positive_duration': s.pickup_datetime >= s.dropoff_datetime,
        'duration_over_24h': t.trip_duration_minutes > 1440,
        'invalid_location':
            (s.pickup_location_id BETWEEN 1 AND 265 AND s.dropoff_location_id BETWEEN 1 AND 265) IS NOT TRUE,
        'invalid_distance': (s.trip_distance_miles >= 0) IS NOT TRUE,
        'distance_over_500_miles': s.trip_distance_miles > 500,
        'missing_amount': s.fare_amount + s.total_amount IS NULL,
        'negative_amount': least(s.fare_amount, s.total_amount) < 0
    }) IF rule.value] AS broken
FROM standardize_trips AS s
JOIN parse_trip_times AS t USING (source_file, file_row_number)
JOIN type_trip_numbers AS n USING (source_file, file_row_number)
JOIN bronze_trips AS b USING (source_file, file_row_number)
