SELECT COLUMNS('_location_id$')::BIGINT, is_rush_hour, count(*) AS trips,
    list_sort(list(trip_duration_minutes))[ceil(count(*) / 2)::BIGINT] AS median_minutes,
    list_sort(list(trip_duration_minutes))[ceil(9 * count(*) / 10)::BIGINT] AS p90_minutes,
    list_sort(list(fare_amount))[ceil(count(*) / 2)::BIGINT] AS median_fare
FROM described_trips
GROUP BY ALL
