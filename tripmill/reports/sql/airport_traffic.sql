WITH visits AS (
    SELECT *, unnest(['from', 'to']) AS direction,
        unnest([pickup_location_id, dropoff_location_id])::BIGINT AS location_id
    FROM described_trips
)
SELECT year_month, location_id, direction, zone_name, count(*) AS trips, sum(total_amount)::DECIMAL(22, 2) AS revenue,
    sum(airport_fee_amount)::DECIMAL(22, 2) AS airport_fees,
    count(*) FILTER (airport_fee_amount = 0) AS trips_without_fee, avg(trip_duration_minutes) AS mean_minutes
FROM visits JOIN dim_zone USING (location_id)
WHERE is_airport
GROUP BY ALL
