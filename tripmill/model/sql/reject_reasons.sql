-- The ten reasons for rejecting a record.
SELECT unnest([
    'invalid_numeric', 'missing_timestamp', 'pickup_outside_source_month', 'non_positive_duration',
    'duration_over_24h', 'invalid_location', 'invalid_distance', 'distance_over_500_miles',
    'missing_amount', 'negative_amount'
]) AS dq_issue
