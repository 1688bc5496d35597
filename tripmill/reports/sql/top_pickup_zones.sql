WITH zones AS (
    SELECT year_month, pickup_location_id::BIGINT AS location_id, count(*) AS trips,
        sum(total_amount)::DECIMAL(22, 2) AS revenue
    FROM described_trips
    GROUP BY ALL
)
SELECT year_month, (rank() OVER (same_month ORDER BY trips DESC, location_id))::INT AS zone_rank,
    location_id, zone_name, borough, trips, revenue, trips / sum(trips) OVER same_month AS share
FROM zones LEFT JOIN dim_zone USING (location_id)
WINDOW same_month AS (PARTITION BY year_month)
QUALIFY zone_rank <= 10
