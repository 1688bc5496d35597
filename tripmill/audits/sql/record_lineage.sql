SELECT r.source_file, r.file_row_number, r.trip_id,
    CASE WHEN r.dq_issue IS NOT NULL THEN 'rejected'
        WHEN r.source_record_id = s.source_record_id THEN 'kept' ELSE 'duplicate' END AS fate,
    r.dq_issue, s.source_file AS kept_file, s.file_row_number AS kept_row_number, s.loaded_at AS kept_loaded_at
FROM stage_trips AS r
LEFT JOIN silver_trips AS s ON s.trip_id = if(r.dq_issue IS NULL, r.trip_id, NULL)
