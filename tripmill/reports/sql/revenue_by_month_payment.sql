SELECT strftime(pickup_datetime, '%Y-%m') AS year_month, payment_type_id, payment_type_name, count(*) AS trips,
    sum(fare_amount)::DECIMAL(22, 2) AS fares, sum(tip_amount)::DECIMAL(22, 2) AS tips,
    sum(total_amount)::DECIMAL(22, 2) AS revenue, avg(total_amount) AS mean_total
FROM fact_trips LEFT JOIN payment_types USING (payment_type_id)
GROUP BY ALL
