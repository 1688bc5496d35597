WITH builds(build_number, seen_before, sees_before) AS (
    VALUES (1, TIMESTAMPTZ '-infinity', TIMESTAMPTZ '2025-09-01 00:00:00+00'),
        (2, '2025-09-01 00:00:00+00', '2026-01-01 00:00:00+00'),
        (3, '2026-01-01 00:00:00+00', '2026-05-01 00:00:00+00'),
        (4, '2026-05-01 00:00:00+00', 'infinity'),
        (5, 'infinity', 'infinity')
),
kept AS (
    SELECT unnest(['silver_trips', 'fact_trips']) AS name, loaded_at FROM silver_trips
    UNION ALL SELECT 'rejected_trips', loaded_at FROM rejected_trips
),
offered AS (
    SELECT if(dq_issue IS NULL, 'silver_trips', 'rejected_trips') AS name, loaded_at FROM stage_trips
    UNION ALL SELECT 'fact_trips', loaded_at FROM silver_trips
),
steps AS (SELECT *, unnest(['silver_trips', 'rejected_trips', 'fact_trips']) AS table_name FROM builds),
marked AS (
    SELECT build_number, table_name, sees_before,
        max(loaded_at) FILTER (loaded_at < seen_before) AS latest,
        count(*) FILTER (loaded_at < seen_before) AS rows_before,
        count(*) FILTER (loaded_at < sees_before) AS rows_after
    FROM steps LEFT JOIN kept ON name = table_name
    GROUP BY ALL
)
SELECT build_number, table_name, ifnull(latest, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark,
    count(*) FILTER (loaded_at < sees_before AND (loaded_at < latest) IS NOT TRUE) AS batch_rows,
    rows_after - rows_before AS rows_inserted, rows_after
FROM marked LEFT JOIN offered ON name = table_name
GROUP BY ALL
