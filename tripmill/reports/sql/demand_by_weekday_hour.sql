WITH weekdays AS (SELECT DISTINCT day_of_week, day_name FROM dim_date),
hours AS (SELECT DISTINCT hour, day_period, is_rush_hour FROM dim_time),
slots AS (SELECT *, unnest(range(24))::INT AS hour FROM weekdays),
trips AS (
    SELECT isodow(date_day) AS day_of_week, hour, total_amount, passenger_count,
        count(DISTINCT date_day) OVER (PARTITION BY isodow(date_day)) AS dates
    FROM described_trips
)
SELECT slots.day_of_week, hour, day_name, day_period, is_rush_hour, count(total_amount) AS trips,
    ifnull(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue,
    count(total_amount) / max(max(dates)) OVER (PARTITION BY slots.day_of_week) AS trips_per_day,
    avg(passenger_count::DOUBLE) AS mean_passengers
FROM slots JOIN hours USING (hour) LEFT JOIN trips USING (day_of_week, hour)
GROUP BY slots.day_of_week, hour, day_name, day_period, is_rush_hour
