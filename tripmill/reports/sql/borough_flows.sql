SELECT pickup_borough, dropoff_borough, day_period, count(*) AS trips, sum(total_amount)::DECIMAL(22, 2) AS revenue,
    avg(trip_distance_miles) AS mean_miles,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough, day_period) AS share_of_origin
FROM described_trips
GROUP BY pickup_borough, dropoff_borough, day_period
