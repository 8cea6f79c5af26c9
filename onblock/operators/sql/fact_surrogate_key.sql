SELECT
    row_number() OVER (
        ORDER BY year NULLS FIRST, month NULLS FIRST, carrier, airport, arr_flights, arr_delay
    ) AS flight_id,
    year, month, carrier, airport, arr_flights, arr_delay
FROM facts
