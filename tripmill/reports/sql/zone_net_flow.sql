WITH moves AS (
    SELECT unnest([pickup_location_id, dropoff_location_id])::BIGINT AS location_id,
        date_trunc('hour', unnest([pickup_datetime, dropoff_datetime])) AS hour_start, unnest([-1, 1]) AS change
    FROM silver_trips
)
SELECT location_id, hour_start, count(*) FILTER (change < 0) AS pickups, count(*) FILTER (change > 0) AS dropoffs,
    sum(change)::BIGINT AS net_flow,
    (sum(sum(change)) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT AS net_flow_today
FROM moves
GROUP BY location_id, hour_start
