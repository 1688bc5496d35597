SELECT * EXCLUDE (broken), broken[1] AS dq_issue
FROM judged_trips
