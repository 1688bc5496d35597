WITH daily AS (SELECT pickup_datetime::DATE AS date_day, count(*) AS n FROM silver_trips GROUP BY ALL),
days AS (SELECT unnest(generate_series(min(date_day), max(date_day), INTERVAL 1 DAY))::DATE AS date_day FROM daily),
series AS (
    SELECT date_day, ifnull(n, 0) AS trips,
        list(trips) OVER (PARTITION BY isodow(date_day) ORDER BY date_day ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
            AS earlier
    FROM days LEFT JOIN daily USING (date_day)
)
SELECT date_day, trips, if(len(earlier) = 4, list_median(earlier), NULL) AS usual_trips,
    CASE WHEN usual_trips IS NULL THEN 'unknown' WHEN 2 * trips < usual_trips THEN 'low'
        WHEN trips > 2 * usual_trips THEN 'high' ELSE 'normal' END AS verdict
FROM series
