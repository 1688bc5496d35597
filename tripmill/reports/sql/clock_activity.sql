SELECT *,
    (SELECT count(*) FROM fact_trips WHERE pickup_time_key = time_key) AS pickups,
    (SELECT count(*) FROM fact_trips WHERE dropoff_time_key = time_key) AS dropoffs
FROM dim_time
