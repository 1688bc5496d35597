WITH steps AS (
    SELECT source_file, file_row_number - 1 AS gap_end,
        lag(file_row_number, 1, 0) OVER (PARTITION BY source_file ORDER BY file_row_number) + 1 AS gap_start
    FROM bronze_trips
    WHERE file_row_number >= 1
)
SELECT source_file, gap_start, gap_end, gap_end - gap_start + 1 AS missing_rows
FROM steps
WHERE gap_start <= gap_end
