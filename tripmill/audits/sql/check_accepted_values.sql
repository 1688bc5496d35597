WITH used AS (
    UNPIVOT (SELECT source_month, vendor_id, payment_type_id, rate_code_id FROM silver_trips)
    ON vendor_id, payment_type_id, rate_code_id INTO NAME column_name VALUE code
)
SELECT column_name, code, count(*) AS trips, min(source_month) AS first_month, max(source_month) AS last_month
FROM used ANTI JOIN listed_codes USING (column_name, code)
GROUP BY ALL
