WITH flags AS (
    SELECT source_record_id, source_file, file_row_number, dq_issue,
        COLUMNS('_(datetime|location_id|miles)$|^(fare|total)_amount$') IS NULL
    FROM stage_trips
)
SELECT source_record_id, name AS column_name, source_file, file_row_number, dq_issue
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (source_record_id, source_file, file_row_number, dq_issue)))
WHERE value
