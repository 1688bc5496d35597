WITH days AS (
    SELECT generate_series::DATE AS d FROM generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY)
)
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS date_day,
    year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
    -- The Spanish month and weekday labels.
    ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre',
        'Noviembre', 'Diciembre'][month(d)] AS month_name,
    strftime(d, '%Y-%m') AS year_month, day(d)::INT AS day_of_month, isodow(d)::INT AS day_of_week,
    ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(d)] AS day_name,
    week(d)::INT AS week_of_year, isodow(d) > 5 AS is_weekend
FROM days
