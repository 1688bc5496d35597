WITH requests AS (
    SELECT request_id, row_number() OVER (ORDER BY requested_at, request_id) AS turn,
        ifnull(start_month, DATE '2025-01-01') AS first_day, ifnull(end_month, DATE '2026-07-01') AS last_day,
        strftime(first_day, '%Y-%m') AS first_month, strftime(last_day, '%Y-%m') AS last_month,
        [
            strftime(month, '%Y-%m')
            FOR month IN generate_series(date_trunc('month', first_day), last_day, INTERVAL 1 MONTH)
        ] AS months
    FROM ingest_requests
),
reads AS (
    SELECT turn, l.source_month,
        b.loaded_at IS NULL AND turn = min(turn) OVER (PARTITION BY source_file, file_row_number) AS is_added
    FROM (SELECT turn, unnest(months) AS source_month FROM requests)
    JOIN landed_trips AS l USING (source_month)
    LEFT JOIN bronze_trips AS b USING (source_file, file_row_number)
),
outcomes AS (
    SELECT request_id, first_month, last_month, len(months)::INT AS months_requested,
        count(DISTINCT source_month) AS found, count(source_month) AS rows_read,
        count(*) FILTER (is_added) AS rows_added
    FROM requests LEFT JOIN reads USING (turn)
    GROUP BY ALL
)
SELECT request_id, first_month, last_month,
    CASE months_requested WHEN 0 THEN 'invalid_range' WHEN found THEN 'ok' ELSE 'missing_file' END AS status,
    months_requested, (months_requested - found)::INT AS months_missing, rows_read, rows_added
FROM outcomes
