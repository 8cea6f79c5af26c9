WITH bronze AS (
    SELECT * REPLACE (
        nullif(carrier, '') AS carrier,
        nullif(carrier_name, '') AS carrier_name,
        nullif(airport, '') AS airport,
        nullif(airport_name, '') AS airport_name
    )
    FROM raw_dataset
),
cleaned AS (SELECT DISTINCT * FROM bronze WHERE arr_flights >= 0 AND arr_delay >= 0)
SELECT
    'bronze' AS layer, 'raw_dataset' AS table_name, count(*) AS row_count,
    sum(arr_flights)::BIGINT AS total_flights, sum(arr_delay) AS delay_minutes
FROM bronze
UNION ALL SELECT 'bronze', 'carrier_lookup', count(*), NULL, NULL FROM carrier_lookup
UNION ALL SELECT 'bronze', 'airport_lookup', count(*), NULL, NULL FROM airport_lookup
UNION ALL
SELECT 'silver', 'cleaned_dataset', count(*), sum(arr_flights)::BIGINT, sum(arr_delay) FROM cleaned
UNION ALL SELECT 'silver', 'cleaned_carrier_lookup', count(*), NULL, NULL FROM carrier_lookup
UNION ALL SELECT 'silver', 'cleaned_airport_lookup', count(*), NULL, NULL FROM airport_lookup
UNION ALL
SELECT 'gold', 'dim_carrier', count(DISTINCT upper(trim(carrier, ' '))), NULL, NULL FROM cleaned
UNION ALL SELECT 'gold', 'dim_airport', count(DISTINCT airport), NULL, NULL FROM cleaned
UNION ALL
SELECT 'gold', 'fact_flight_performance', count(*), sum(arr_flights)::BIGINT, sum(arr_delay)
FROM cleaned
WHERE carrier IS NOT NULL AND airport IS NOT NULL
