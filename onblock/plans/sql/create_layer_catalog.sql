WITH declared AS (
    SELECT 'raw_dataset' AS table_name, * FROM (DESCRIBE raw_dataset)
    UNION ALL SELECT 'carrier_lookup', * FROM (DESCRIBE carrier_lookup)
    UNION ALL SELECT 'airport_lookup', * FROM (DESCRIBE airport_lookup)
),
bronze AS (
    SELECT
        table_name, column_name,
        CASE column_type
            WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type)
        END AS data_type
    FROM declared
)
SELECT 'bronze' AS layer, * FROM bronze
UNION ALL
SELECT 'silver', 'cleaned_' || replace(table_name, 'raw_', ''), column_name, data_type FROM bronze
UNION ALL
SELECT 'gold', 'fact_flight_performance', column_name, data_type
FROM bronze
WHERE table_name = 'raw_dataset' AND data_type <> 'string'
UNION ALL
VALUES
    ('silver', 'cleaned_dataset', 'date', 'date'),
    ('gold', 'dim_carrier', 'carrier_id', 'bigint'),
    ('gold', 'dim_carrier', 'carrier', 'string'),
    ('gold', 'dim_carrier', 'carrier_name', 'string'),
    ('gold', 'dim_airport', 'airport_id', 'bigint'),
    ('gold', 'dim_airport', 'airport', 'string'),
    ('gold', 'dim_airport', 'airport_name', 'string'),
    ('gold', 'fact_flight_performance', 'flight_id', 'bigint'),
    ('gold', 'fact_flight_performance', 'carrier_id', 'bigint'),
    ('gold', 'fact_flight_performance', 'airport_id', 'bigint'),
    ('gold', 'fact_flight_performance', 'total_delay', 'double'),
    ('gold', 'fact_flight_performance', 'on_time_flag', 'int'),
    ('gold', 'fact_flight_performance', 'date', 'date')
