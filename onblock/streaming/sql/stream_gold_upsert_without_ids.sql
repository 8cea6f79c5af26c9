SELECT
    year, month, carrier, airport,
    c.name AS carrier_name, a.name AS airport_name,
    delivery_id, arr_flights, arr_del15, arr_delay,
    (arr_delay < 15)::INT AS on_time_flag,
    list_sum([0, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay])
        AS total_delay
FROM current_versions
LEFT JOIN standard_names c ON c.dimension = 'carrier' AND c.code = carrier
LEFT JOIN standard_names a ON a.dimension = 'airport' AND a.code = airport
WHERE live
