WITH records AS (
    SELECT source_month, source_file, file_row_number, try_cast(raw_record AS JSON) AS record FROM bronze_trips
),
fields AS (
    SELECT source_month, source_file, file_row_number,
        if(json_type(record, '$.booking_channel') = 'VARCHAR', record ->> '$.booking_channel', 'Unknown') AS channel,
        if(json_type(record, '$.meter.build') = 'VARCHAR', record ->> '$.meter.build', 'Unknown') AS build,
        if(json_type(record, '$.driver_note') = 'VARCHAR', record ->> '$.driver_note', NULL) AS note
    FROM records
)
SELECT fields.source_month, channel AS booking_channel, build AS meter_build, count(*) AS records,
    count(note) AS noted_records, max(length(note))::INTEGER AS longest_note, count(trip_id) AS trips,
    coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue
FROM fields
LEFT JOIN silver_trips USING (source_file, file_row_number)
GROUP BY ALL
