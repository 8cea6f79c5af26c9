SELECT
    year, month,
    carrier, coalesce(c.name, carrier_name) AS carrier_name,
    airport, coalesce(a.name, airport_name) AS airport_name,
    a.iso_country, arr_flights
FROM silver
LEFT JOIN standard_names c ON c.dimension = 'carrier' AND c.code = carrier
LEFT JOIN standard_names a ON a.dimension = 'airport' AND a.code = airport
