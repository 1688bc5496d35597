SELECT source_record_id, r.source_month, dq_issue,
    (row_number() OVER (stratum ORDER BY source_record_id))::INT AS sample_rank,
    count(*) OVER stratum AS stratum_rows, source_file, file_row_number, raw_record
FROM rejected_trips AS r JOIN bronze_trips USING (source_file, file_row_number)
WINDOW stratum AS (PARTITION BY r.source_month, dq_issue)
QUALIFY sample_rank <= 20
