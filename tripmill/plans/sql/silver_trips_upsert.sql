WITH RECURSIVE valid AS (
    SELECT trip_id, source_record_id, source_file, file_row_number, loaded_at, total_amount
    FROM stage_trips
    WHERE dq_issue IS NULL
),
-- The whole table as each build leaves it.
states AS (
    (
        SELECT DISTINCT ON (trip_id) 1 AS build, 1 AS last_build, * FROM valid
        WHERE loaded_at < TIMESTAMPTZ '2025-09-01 00:00:00+00'
        ORDER BY loaded_at, source_file, file_row_number
    )
    UNION ALL SELECT 1, NULL, NULL, NULL, NULL, NULL, NULL, NULL
    UNION ALL (
        WITH progress AS (SELECT max(build) + 1 AS build, max(loaded_at) AS mark FROM states HAVING max(build) < 4),
        candidates AS (
            SELECT * REPLACE (build + 1 AS build) FROM states WHERE build < 4
            UNION ALL
            SELECT build, build, valid.* FROM valid JOIN progress ON (loaded_at < mark) IS NOT TRUE
                AND loaded_at < ['2026-01-01 00:00:00+00', '2026-05-01 00:00:00+00', 'infinity'][build - 1]::TIMESTAMPTZ
        )
        SELECT DISTINCT ON (trip_id) * FROM candidates
        ORDER BY last_build DESC, loaded_at, source_file, file_row_number
    )
)
SELECT trip_id, last_build, s.source_record_id <> refreshed.source_record_id AS differs_from_full,
    s.source_record_id, s.source_file, s.file_row_number, s.loaded_at, s.total_amount
FROM states AS s JOIN silver_trips AS refreshed USING (trip_id)
WHERE build = 4
