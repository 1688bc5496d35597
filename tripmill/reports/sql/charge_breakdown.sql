WITH charges AS (
    UNPIVOT (SELECT year_month, COLUMNS('_amount$') FROM described_trips)
    ON COLUMNS(* EXCLUDE (year_month, total_amount)) INTO NAME charge VALUE value
)
SELECT year_month, charge, count(*) FILTER (value <> 0) AS trips_charged, sum(value)::DECIMAL(22, 2) AS amount,
    sum(value) / nullif(sum(total_amount), 0) AS share_of_revenue
FROM charges
GROUP BY ALL
