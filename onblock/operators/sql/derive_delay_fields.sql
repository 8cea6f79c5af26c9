SELECT
    year, month, carrier, airport, arr_delay,
    coalesce(arr_delay < 15, false)::INT AS on_time_flag,
    list_sum([0, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay])
        AS total_delay
FROM raw_dataset
