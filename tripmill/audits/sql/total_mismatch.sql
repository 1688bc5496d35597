WITH differences AS (
    SELECT source_month, vendor_id, 2 * total_amount - list_sum([*COLUMNS('_amount$')]) AS difference FROM fact_trips
)
SELECT source_month, vendor_id, count(*) AS trips,
    count(*) FILTER (difference > 0) AS trips_over, count(*) FILTER (difference < 0) AS trips_under,
    sum(difference)::DECIMAL(22, 2) AS net_difference, sum(abs(difference))::DECIMAL(22, 2) AS absolute_difference
FROM differences
GROUP BY ALL
