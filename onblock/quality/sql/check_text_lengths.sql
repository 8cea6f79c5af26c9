WITH widths (table_name, column_name, max_allowed) AS (
    VALUES
        ('raw_dataset', 'carrier', 50), ('raw_dataset', 'carrier_name', 255),
        ('raw_dataset', 'airport', 50), ('raw_dataset', 'airport_name', 255),
        ('carrier_lookup', 'carrier', 50), ('carrier_lookup', 'carrier_name', 255),
        ('airport_lookup', 'iso_country', 50), ('airport_lookup', 'name', 50),
        ('airport_lookup', 'iata_code', 255),
        ('prior_dim_carrier', 'carrier', 50), ('prior_dim_carrier', 'carrier_name', 50),
        ('prior_dim_airport', 'airport', 50), ('prior_dim_airport', 'airport_name', 255)
),
cells AS (
    UNPIVOT (
        SELECT 'raw_dataset' AS table_name, * FROM raw_dataset
        UNION ALL BY NAME SELECT 'carrier_lookup' AS table_name, * FROM carrier_lookup
        UNION ALL BY NAME SELECT 'airport_lookup' AS table_name, * FROM airport_lookup
        UNION ALL BY NAME SELECT 'prior_dim_carrier' AS table_name, * FROM prior_dim_carrier
        UNION ALL BY NAME SELECT 'prior_dim_airport' AS table_name, * FROM prior_dim_airport
    )
    ON carrier, carrier_name, airport, airport_name, iso_country, name, iata_code
    INTO NAME column_name VALUE value
)
SELECT
    table_name, column_name, max_allowed,
    count(value) AS checked,
    count(*) FILTER (length(value) > max_allowed) AS too_long,
    max(length(value))::INT AS longest
FROM widths LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
