WITH staged AS (
    SELECT source_month, count(*) AS bronze_rows, count(dq_issue) AS rejected_rows,
        count(*) FILTER (dq_issue IS NULL) - count(DISTINCT trip_id) FILTER (dq_issue IS NULL) AS duplicate_rows
    FROM stage_trips
    GROUP BY ALL
),
silver AS (SELECT source_month, count(*) AS n, sum(total_amount) AS amount FROM silver_trips GROUP BY ALL),
fact AS (SELECT source_month, count(*) AS n, sum(total_amount) AS amount FROM fact_trips GROUP BY ALL)
SELECT staged.*, ifnull(silver.n, 0) AS silver_rows, ifnull(fact.n, 0) AS fact_rows,
    ifnull(silver.amount, 0)::DECIMAL(22, 2) AS silver_total, ifnull(fact.amount, 0)::DECIMAL(22, 2) AS fact_total,
    bronze_rows = rejected_rows + duplicate_rows + silver_rows AND fact_rows = silver_rows
        AND fact_total = silver_total AS balanced
FROM staged LEFT JOIN silver USING (source_month) LEFT JOIN fact USING (source_month)
