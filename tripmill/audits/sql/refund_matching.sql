SELECT r.source_record_id, r.total_amount AS refund_amount,
    count(s.trip_id) AS matches, min(s.trip_id) AS matched_trip_id
FROM rejected_trips AS r
LEFT JOIN silver_trips AS s
    ON s.vendor_id IS NOT DISTINCT FROM r.vendor_id AND s.total_amount = -r.total_amount
    AND s.pickup_datetime = r.pickup_datetime AND s.dropoff_datetime = r.dropoff_datetime
    AND s.pickup_location_id = r.pickup_location_id AND s.dropoff_location_id = r.dropoff_location_id
WHERE r.dq_issue = 'negative_amount' AND r.total_amount < 0
GROUP BY ALL
