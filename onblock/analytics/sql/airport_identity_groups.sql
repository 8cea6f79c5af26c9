WITH RECURSIVE sightings AS (
    SELECT DISTINCT
        upper(trim(airport, ' ')) AS code, nullif(upper(trim(airport_name, ' ')), '') AS name
    FROM raw_dataset
    WHERE code <> ''
),
reach AS (
    SELECT DISTINCT code AS airport, code FROM sightings
    UNION
    SELECT reach.airport, namesake.code
    FROM reach
    JOIN sightings ON sightings.code = reach.code
    JOIN sightings namesake ON namesake.name = sightings.name
)
SELECT airport, min(code) AS group_code, count(*) AS group_size FROM reach GROUP BY ALL
