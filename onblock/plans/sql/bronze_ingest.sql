SELECT * REPLACE (
    nullif(carrier, '') AS carrier,
    nullif(carrier_name, '') AS carrier_name,
    nullif(airport, '') AS airport,
    nullif(airport_name, '') AS airport_name
)
FROM raw_dataset
