WITH trips AS (SELECT *, strftime(pickup_datetime, '%Y-%m') AS pickup_month FROM fact_trips)
SELECT ifnull(pickup_month, 'ALL') AS year_month, ifnull(vendor_id::VARCHAR, 'ALL') AS vendor,
    ifnull(payment_type_id::VARCHAR, 'ALL') AS payment_type, ifnull(rate_code_id::VARCHAR, 'ALL') AS rate_code,
    count(*) AS trips, sum(trip_distance_miles)::DECIMAL(22, 2) AS miles,
    sum(total_amount)::DECIMAL(22, 2) AS revenue, count(DISTINCT pickup_location_id) AS pickup_zones
FROM trips
GROUP BY CUBE (pickup_month, vendor_id, payment_type_id, rate_code_id)
HAVING count(*) > 0
