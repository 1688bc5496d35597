WITH keyed(table_name, column_name) AS (
    VALUES ('silver_trips', 'trip_id'), ('rejected_trips', 'source_record_id'), ('fact_trips', 'trip_id'),
        ('silver_zones', 'location_id'), ('dim_zone', 'location_id'),
        ('dim_date', 'date_key'), ('dim_time', 'time_key'),
        ('vendor_codes', 'vendor_id'), ('dim_vendor', 'vendor_id'),
        ('payment_types', 'payment_type_id'), ('dim_payment_type', 'payment_type_id'),
        ('rate_codes', 'rate_code_id'), ('dim_rate_code', 'rate_code_id')
),
key_counts AS (SELECT table_name, value, count(*) AS n FROM table_keys GROUP BY ALL),
silver_nulls AS (
    SELECT count(*) - count(COLUMNS('_datetime$|_location_id$|^(rate_code_id|total_amount|source_month|loaded_at)$'))
    FROM silver_trips
),
fact_nulls AS (
    SELECT count(*) - count(COLUMNS('_key$|(location|vendor|type|code)_id$|_miles$|_minutes$|^total_amount$'))
    FROM fact_trips
),
fact_columns AS (UNPIVOT fact_nulls ON COLUMNS(*) INTO NAME column_name VALUE nulls),
results(table_name, column_name, kind, failures) AS (
    SELECT table_name, column_name, 'unique', count(value) FILTER (n > 1)
    FROM keyed LEFT JOIN key_counts USING (table_name) GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'not_null', ifnull(sum(n) FILTER (value IS NULL), 0)
    FROM keyed LEFT JOIN key_counts USING (table_name) GROUP BY ALL
    UNION ALL
    SELECT 'silver_trips', name, 'not_null', value FROM (UNPIVOT silver_nulls ON COLUMNS(*))
    UNION ALL
    SELECT 'fact_trips', column_name, 'not_null', nulls FROM fact_columns
    UNION ALL
    SELECT 'fact_trips', column_name, 'relationships', count(missing_key)
    FROM fact_columns LEFT JOIN check_relationships USING (column_name)
    WHERE regexp_matches(column_name, '_(key|id)$') GROUP BY ALL
    UNION ALL
    SELECT 'rejected_trips', 'dq_issue', 'not_null', count(*) - count(dq_issue) FROM rejected_trips
    UNION ALL
    SELECT 'rejected_trips', 'dq_issue', 'accepted_values', count(DISTINCT dq_issue)
    FROM rejected_trips ANTI JOIN reject_reasons USING (dq_issue)
)
SELECT table_name, column_name, kind, failures::BIGINT AS failures, failures = 0 AS passed
FROM results
