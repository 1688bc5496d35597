WITH trimmed AS (
    SELECT try_cast(try_cast(trim(location_id) AS DECIMAL(38, 0)) AS BIGINT) AS location_id,
        trim(COLUMNS(['borough', 'zone_name', 'service_zone']), ' '), source_file, loaded_at
    FROM zone_lookup
    WHERE regexp_full_match(location_id, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')
),
labelled AS (
    SELECT location_id, ifnull(nullif(COLUMNS(['borough', 'zone_name', 'service_zone']), 'N/A'), 'Unknown'),
        source_file, loaded_at
    FROM trimmed
    WHERE location_id IS NOT NULL
)
SELECT DISTINCT ON (location_id) *
FROM labelled
ORDER BY loaded_at DESC, borough, zone_name, service_zone, source_file
