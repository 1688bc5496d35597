WITH RECURSIVE links AS (
    SELECT a.trip_id AS one, b.trip_id AS other
    FROM silver_trips AS a
    JOIN silver_trips AS b USING (pickup_location_id, dropoff_location_id, trip_distance_miles, fare_amount)
    WHERE a.trip_id <> b.trip_id AND a.vendor_id IS NOT DISTINCT FROM b.vendor_id
        AND abs(epoch_us(a.pickup_datetime) - epoch_us(b.pickup_datetime)) <= 60000000
        AND abs(epoch_us(a.dropoff_datetime) - epoch_us(b.dropoff_datetime)) <= 60000000
),
reach(trip_id, reached) AS (
    SELECT one, one FROM links
    UNION
    SELECT trip_id, other FROM reach JOIN links ON one = reached
)
SELECT trip_id, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY trip_id
