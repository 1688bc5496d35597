SELECT *,
    (SELECT count(*) FROM fact_trips WHERE pickup_date_key = date_key) AS pickups,
    (SELECT count(*) FROM fact_trips WHERE dropoff_date_key = date_key) AS dropoffs
FROM dim_date
