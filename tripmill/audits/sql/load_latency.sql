WITH loads AS (
    SELECT source_month, loaded_at, count(*) AS n FROM bronze_trips GROUP BY ALL
),
months AS (
    SELECT source_month, count(*) AS loads, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
        (sum(n) - arg_min(n, loaded_at))::BIGINT AS rows_after_first_load,
        try_cast(nullif(regexp_extract(source_month, '^\d{4}-\d\d$'), '') || '-01' AS DATE) AS month
    FROM loads
    GROUP BY ALL
),
expected AS (
    SELECT strftime(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)), '%Y-%m') AS source_month
    FROM months
)
SELECT source_month, ifnull(loads, 0) AS loads, first_loaded_at, last_loaded_at,
    ifnull(rows_after_first_load, 0) AS rows_after_first_load,
    (make_timestamp(epoch_us(first_loaded_at))::DATE - last_day(month))::INT AS days_to_first_load,
    (make_timestamp(epoch_us(last_loaded_at))::DATE - last_day(month))::INT AS days_to_last_load
FROM months FULL JOIN expected USING (source_month)
