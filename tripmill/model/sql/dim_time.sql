SELECT strftime(t, '%H%M')::BIGINT AS time_key, hour(t)::INT AS hour, minute(t)::INT AS minute,
    strftime(t, '%H:%M') AS time_label,
    -- The Spanish labels of the four quarters of the day.
    ['Madrugada', 'Mañana', 'Tarde', 'Noche'][hour(t) // 6 + 1] AS day_period,
    hour(t) BETWEEN 7 AND 9 OR hour(t) BETWEEN 16 AND 19 AS is_rush_hour
FROM range(TIMESTAMP '2000-01-01', TIMESTAMP '2000-01-02', INTERVAL 1 MINUTE) AS clock(t)
