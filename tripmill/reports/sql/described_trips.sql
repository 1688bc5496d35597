-- Silver trips with the attributes that reports group them by.
SELECT s.*, strftime(pickup_datetime, '%Y-%m') AS year_month, pickup_datetime::DATE AS date_day,
    t.hour, t.day_period, t.is_rush_hour,
    ifnull(origin.borough, 'Unknown') AS pickup_borough, ifnull(destination.borough, 'Unknown') AS dropoff_borough
FROM silver_trips AS s
JOIN dim_time AS t ON t.time_label = strftime(pickup_datetime, '%H:%M')
LEFT JOIN dim_zone AS origin ON origin.location_id = pickup_location_id
LEFT JOIN dim_zone AS destination ON destination.location_id = dropoff_location_id
