WITH cells AS (
    SELECT source_file, file_row_number, try_cast(raw_record AS JSON) AS record, unnest(['pickup', 'dropoff']) AS side
    FROM bronze_trips
),
texts AS (
    SELECT source_file, file_row_number, side,
        json_extract_string(record, 'tpep_' || side || '_datetime') AS written,
        json_type(record, 'tpep_' || side || '_datetime') AS kind
    FROM cells
),
epochs AS (
    SELECT *, CASE WHEN kind <> 'VARCHAR' OR regexp_full_match(written, '\d+')
        THEN try_cast(written AS DECIMAL(38, 0))::HUGEINT END AS n
    FROM texts
),
instants AS (
    SELECT *, CASE
        WHEN abs(n) >= 100000000000000000 THEN (n - (n % 1000 + 1000) % 1000) // 1000
        WHEN abs(n) >= 100000000000000 THEN n
        WHEN abs(n) >= 100000000000 THEN n * 1000
        WHEN n IS NOT NULL THEN n * 1000000
        WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
            THEN epoch_us(try_cast(left(written, 26) AS TIMESTAMP))
    END AS micros
    FROM epochs
),
times AS (
    SELECT *, CASE WHEN micros >= epoch_us(TIMESTAMP '0001-01-01') AND micros < epoch_us(TIMESTAMP '10000-01-01')
        THEN make_timestamp(micros::BIGINT) END AS moment
    FROM instants
),
pairs AS (
    SELECT source_file, file_row_number,
        max(moment) FILTER (side = 'pickup') AS pickup_datetime,
        max(moment) FILTER (side = 'dropoff') AS dropoff_datetime
    FROM times
    GROUP BY ALL
)
SELECT *,
    (epoch(date_trunc('second', dropoff_datetime) - date_trunc('second', pickup_datetime)) / 60)::DECIMAL(18, 6)
        AS trip_duration_minutes
FROM pairs
