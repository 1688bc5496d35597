SELECT f.trip_id,
    pd.date_day AS pickup_date_day, pd.day_name AS pickup_day_name, pd.is_weekend AS pickup_is_weekend,
    pt.time_label AS pickup_time_label, pt.day_period AS pickup_day_period, pt.is_rush_hour AS pickup_is_rush_hour,
    pz.borough AS pickup_borough, pz.zone_name AS pickup_zone_name, pz.is_airport AS pickup_is_airport,
    dd.date_day AS dropoff_date_day, dd.day_name AS dropoff_day_name, dd.is_weekend AS dropoff_is_weekend,
    dt.time_label AS dropoff_time_label, dt.day_period AS dropoff_day_period, dt.is_rush_hour AS dropoff_is_rush_hour,
    dz.borough AS dropoff_borough, dz.zone_name AS dropoff_zone_name, dz.is_airport AS dropoff_is_airport,
    vendor_name, payment_type_name, rate_code_name, f.total_amount
FROM fact_trips AS f
LEFT JOIN dim_date AS pd ON pd.date_key = f.pickup_date_key
LEFT JOIN dim_time AS pt ON pt.time_key = f.pickup_time_key
LEFT JOIN dim_zone AS pz ON pz.location_id = f.pickup_location_id
LEFT JOIN dim_date AS dd ON dd.date_key = f.dropoff_date_key
LEFT JOIN dim_time AS dt ON dt.time_key = f.dropoff_time_key
LEFT JOIN dim_zone AS dz ON dz.location_id = f.dropoff_location_id
LEFT JOIN vendor_codes USING (vendor_id)
LEFT JOIN payment_types USING (payment_type_id)
LEFT JOIN rate_codes USING (rate_code_id)
