WITH fares AS (
    SELECT trip_id, rate_code_id, floor(trip_distance_miles)::INT AS whole_miles, fare_amount FROM silver_trips
),
quartiles AS (
    SELECT rate_code_id, whole_miles,
        list_sort(list(fare_amount))[ceil(count(*) / 4)::BIGINT] AS lower_quartile,
        list_sort(list(fare_amount))[ceil(3 * count(*) / 4)::BIGINT] AS upper_quartile,
        count(*) AS group_trips
    FROM fares
    GROUP BY ALL
)
SELECT * FROM fares JOIN quartiles USING (rate_code_id, whole_miles)
WHERE fare_amount > upper_quartile + 3 * (upper_quartile - lower_quartile)
