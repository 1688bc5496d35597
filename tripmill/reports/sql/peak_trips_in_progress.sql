WITH spans AS (
    SELECT pickup_datetime, dropoff_datetime,
        unnest(range(date_trunc('day', pickup_datetime), dropoff_datetime, INTERVAL 1 DAY)) AS midnight
    FROM silver_trips
),
moves AS (
    SELECT midnight, unnest([greatest(pickup_datetime, midnight), dropoff_datetime]) AS moment,
        unnest([1, -1]) AS change
    FROM spans
),
levels AS (SELECT *, sum(change) OVER (PARTITION BY midnight ORDER BY moment) AS under_way FROM moves)
SELECT midnight::DATE AS date_day, count(*) // 2 AS active_trips, max(under_way)::BIGINT AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels
GROUP BY ALL
