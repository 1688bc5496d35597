WITH tested AS (
    SELECT source_month, broken, unnest((SELECT list(dq_issue) FROM reject_reasons)) AS dq_issue FROM judged_trips
)
SELECT source_month, dq_issue,
    count(*) FILTER (broken[1] = dq_issue) AS rejected_rows,
    count(*) FILTER (list_contains(broken, dq_issue)) AS breaking_rows,
    count(*) FILTER (broken = [dq_issue]) AS sole_rows,
    rejected_rows / count(*) AS rejected_share
FROM tested
GROUP BY source_month, dq_issue
