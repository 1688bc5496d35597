SELECT * FROM stage_trips WHERE dq_issue IS NOT NULL
