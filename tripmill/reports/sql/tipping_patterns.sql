SELECT payment_type_id, rate_code_id, day_period, count(*) AS trips, count(*) FILTER (tip_amount > 0) AS tipped_trips,
    sum(tip_amount)::DECIMAL(22, 2) AS tips, sum(tip_amount) / sum(fare_amount) AS tip_rate,
    median(tip_amount / fare_amount) FILTER (tip_amount > 0) AS median_tip_rate
FROM fact_trips JOIN dim_time ON time_key = pickup_time_key
WHERE fare_amount > 0
GROUP BY ALL
