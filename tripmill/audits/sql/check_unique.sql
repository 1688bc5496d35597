SELECT trip_id, count(*) AS occurrences, count(DISTINCT loaded_at) AS loads,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    (sum(total_amount) - min(total_amount))::DECIMAL(22, 2) AS excess_amount
FROM stage_trips
WHERE dq_issue IS NULL
GROUP BY trip_id
HAVING count(*) > 1
