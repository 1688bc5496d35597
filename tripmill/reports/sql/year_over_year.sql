WITH months AS (
    SELECT year_month, strftime(date_day - INTERVAL 1 YEAR, '%Y-%m') AS year_before, pickup_borough AS borough,
        count(*) AS trips, sum(total_amount)::DECIMAL(22, 2) AS revenue
    FROM described_trips
    GROUP BY ALL
)
SELECT m.* EXCLUDE (year_before), p.trips AS prior_trips, p.revenue AS prior_revenue,
    m.revenue / nullif(p.revenue, 0) AS revenue_ratio
FROM months AS m
LEFT JOIN months AS p ON p.borough = m.borough AND p.year_month = m.year_before
