WITH built AS (
    SELECT table_name, count(*) FILTER (NOT passed)::INT AS failed_checks
    FROM check_suite
    WHERE table_name NOT IN ('vendor_codes', 'payment_types', 'rate_codes')
    GROUP BY ALL
)
SELECT table_name, if(regexp_matches(table_name, '^(fact|dim)_'), 'gold', 'silver') AS layer,
    count(column_name) AS row_count, count(DISTINCT value) AS distinct_keys,
    if(table_name LIKE '%_trips', ifnull(sum(total_amount), 0), NULL)::DECIMAL(22, 2) AS total_amount, failed_checks
FROM built LEFT JOIN table_keys USING (table_name)
GROUP BY table_name, failed_checks
