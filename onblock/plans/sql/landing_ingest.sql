SELECT
    file_name,
    field['year']::INT AS year,
    field['month']::INT AS month,
    field['carrier'] AS carrier,
    field['carrier_name'] AS carrier_name,
    field['airport'] AS airport,
    field['airport_name'] AS airport_name,
    field['arr_flights']::INT AS arr_flights,
    field['arr_del15']::INT AS arr_del15,
    field['carrier_ct']::INT AS carrier_ct,
    field['weather_ct']::INT AS weather_ct,
    field['nas_ct']::INT AS nas_ct,
    field['security_ct']::INT AS security_ct,
    field['late_aircraft_ct']::INT AS late_aircraft_ct,
    field['arr_cancelled']::INT AS arr_cancelled,
    field['arr_diverted']::INT AS arr_diverted,
    field['arr_delay']::DOUBLE AS arr_delay,
    field['carrier_delay']::DOUBLE AS carrier_delay,
    field['weather_delay']::DOUBLE AS weather_delay,
    field['nas_delay']::DOUBLE AS nas_delay,
    field['security_delay']::DOUBLE AS security_delay,
    field['late_aircraft_delay']::DOUBLE AS late_aircraft_delay
FROM accepted_records
