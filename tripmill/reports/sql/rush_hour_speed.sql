SELECT pickup_borough AS borough, isodow(date_day) > 5 AS is_weekend, is_rush_hour, count(*) AS trips,
    sum(trip_distance_miles)::DECIMAL(22, 2) AS miles,
    60 * sum(trip_distance_miles) / sum(trip_duration_minutes) AS miles_per_hour,
    sum(fare_amount) / sum(trip_distance_miles) AS fare_per_mile
FROM described_trips
WHERE trip_distance_miles > 0 AND trip_duration_minutes > 0
GROUP BY ALL
