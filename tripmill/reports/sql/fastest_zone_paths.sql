WITH RECURSIVE direct AS (
    SELECT pickup_location_id::BIGINT AS origin, dropoff_location_id::BIGINT AS destination,
        list_sort(list(round(trip_duration_minutes * 60)::BIGINT))[ceil(count(*) / 2)::BIGINT] AS seconds
    FROM silver_trips
    WHERE pickup_location_id <> dropoff_location_id
    GROUP BY ALL
),
-- A path's price is its seconds times 1000 plus its legs, so the cheapest has the fewest legs too.
best(origin, destination, price) USING KEY (origin, destination) AS (
    SELECT origin, destination, seconds * 1000 + 1 FROM direct
    UNION ALL
    SELECT origin, destination, offer
    FROM (
        SELECT b.origin, d.destination, min(b.price + d.seconds * 1000 + 1) AS offer
        FROM best AS b JOIN direct AS d ON d.origin = b.destination
        WHERE b.origin <> d.destination
        GROUP BY ALL
    )
    LEFT JOIN recurring.best AS known USING (origin, destination)
    WHERE known.price IS NULL OR offer < known.price
)
SELECT origin AS from_location_id, destination AS to_location_id, price // 1000 AS best_seconds,
    (price % 1000)::INT AS legs, seconds AS direct_seconds
FROM best LEFT JOIN direct USING (origin, destination)
