WITH records AS (
    SELECT * REPLACE (if(vendor_id IN (SELECT vendor_id FROM vendor_codes), vendor_id, -1)::BIGINT AS vendor_id),
        source_record_id IN (SELECT source_record_id FROM silver_trips) AS is_kept
    FROM stage_trips
)
SELECT source_month, vendor_id, vendor_name, count(*) AS records, count(dq_issue) AS rejected_rows,
    count(*) FILTER (dq_issue IS NULL AND NOT is_kept) AS duplicate_rows, count(*) FILTER (is_kept) AS trips,
    count(dq_issue) / count(*) AS rejected_share,
    count(*) FILTER (is_kept AND is_store_and_forward) AS forwarded_trips,
    count(*) FILTER (is_kept AND passenger_count IS NULL) AS trips_without_passengers
FROM records LEFT JOIN vendor_codes USING (vendor_id)
GROUP BY ALL
