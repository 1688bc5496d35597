WITH late AS (
    SELECT source_month, strftime(pickup_datetime, '%Y-%m') AS pickup_month, trip_id, total_amount,
        len(broken) = 1 AS only_late, trip_id IN (SELECT trip_id FROM silver_trips) AS in_silver, count(*) AS n
    FROM judged_trips
    WHERE broken[1] = 'pickup_outside_source_month'
    GROUP BY ALL
)
SELECT source_month, pickup_month, sum(n)::BIGINT AS late_rows,
    sum(if(only_late, n, 0))::BIGINT AS otherwise_valid,
    sum(if(only_late AND in_silver, n, 0))::BIGINT AS already_in_silver,
    count(*) FILTER (only_late AND NOT in_silver) AS recoverable_trips,
    sum(if(only_late AND NOT in_silver, total_amount, 0))::DECIMAL(22, 2) AS recoverable_amount
FROM late
GROUP BY ALL
