WITH numbers AS (SELECT *, coalesce(whole::DOUBLE, cents::DOUBLE) AS value FROM raw_numbers)
SELECT source_month, column_name,
    count(*) FILTER (is_absent) AS absent_rows, count(*) FILTER (has_failed) AS failed_rows, count(value) AS value_rows,
    count(*) FILTER (value = 0) AS zero_rows, count(*) FILTER (value < 0) AS negative_rows,
    count(DISTINCT whole) + count(DISTINCT cents) AS distinct_values, min(value) AS min_value, max(value) AS max_value
FROM numbers
GROUP BY ALL
