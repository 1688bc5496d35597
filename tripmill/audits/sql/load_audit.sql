SELECT source_month, count(*) AS row_count FROM bronze_trips GROUP BY ALL ORDER BY source_month
