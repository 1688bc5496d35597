WITH daily AS (
    SELECT date_day, count(trip_id) AS trips, ifnull(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue
    FROM dim_date LEFT JOIN described_trips USING (date_day)
    GROUP BY ALL
)
SELECT *, avg(revenue) OVER (ORDER BY date_day ROWS 6 PRECEDING) AS mean_revenue_7d,
    (sum(revenue) OVER (PARTITION BY last_day(date_day) ORDER BY date_day))::DECIMAL(22, 2) AS month_to_date
FROM daily
