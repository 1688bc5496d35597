SELECT DISTINCT ON (trip_id) *
FROM stage_trips
WHERE dq_issue IS NULL
ORDER BY loaded_at, source_file, file_row_number
