WITH lines AS (
    SELECT [
        trim(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), ' ') || if(cell IN ('', '""'), NULL, '')
        FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
    FROM zone_file_lines
    WHERE line_number > (SELECT min(line_number) FROM zone_file_lines)
),
proposed AS (
    SELECT try_cast(try_cast(cells[1] AS DECIMAL(38, 0)) AS BIGINT) AS location_id,
        min([ifnull(nullif(cells[i], 'N/A'), 'Unknown') FOR i IN [2, 3, 4]]) AS labels
    FROM lines
    WHERE regexp_full_match(cells[1], '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') AND location_id IS NOT NULL
    GROUP BY ALL
),
visits AS (SELECT unnest(list_distinct([pickup_location_id, dropoff_location_id])) AS zone FROM silver_trips)
SELECT location_id,
    CASE WHEN borough IS NULL THEN 'added' WHEN labels IS NULL THEN 'removed'
        WHEN borough <> labels[1] THEN 'moved' ELSE 'relabelled' END AS change,
    borough AS old_borough, zone_name AS old_zone_name, service_zone AS old_service_zone,
    labels[1] AS new_borough, labels[2] AS new_zone_name, labels[3] AS new_service_zone,
    count(zone) AS trips
FROM silver_zones FULL JOIN proposed USING (location_id) LEFT JOIN visits ON zone = location_id
WHERE labels IS DISTINCT FROM [borough, zone_name, service_zone]
GROUP BY ALL
