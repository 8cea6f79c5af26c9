WITH named_values AS (
    SELECT
        file_name, line_no, name,
        fields[list_position(names, name)] AS text,
        name IN (SELECT column_name FROM report_columns WHERE position NOT BETWEEN 3 AND 6)
            AND regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') AS is_number
    FROM (
        SELECT *, unnest(list_distinct(names)) AS name FROM records WHERE is_sound AND file_accepted
    )
    WHERE name <> '' AND text <> ''
),
distinct_records AS (
    SELECT DISTINCT
        list((name, text) ORDER BY name) FILTER (NOT is_number) AS texts,
        list((name, try_cast(text AS DECIMAL(38, 12))) ORDER BY name) FILTER (is_number) AS numbers
    FROM named_values
    GROUP BY file_name, line_no
)
SELECT
    try_cast(trunc(number['year']) AS INT) AS year,
    try_cast(trunc(number['month']) AS INT) AS month,
    upper(trim(text['carrier'], ' ')) AS carrier,
    text['airport'] AS airport,
    try_cast(trunc(number['arr_flights']) AS INT) AS arr_flights,
    number['arr_del15']::DOUBLE AS arr_del15,
    number['carrier_ct']::DOUBLE AS carrier_ct,
    number['weather_ct']::DOUBLE AS weather_ct,
    number['nas_ct']::DOUBLE AS nas_ct,
    number['security_ct']::DOUBLE AS security_ct,
    number['late_aircraft_ct']::DOUBLE AS late_aircraft_ct,
    number['arr_cancelled']::DOUBLE AS arr_cancelled,
    number['arr_diverted']::DOUBLE AS arr_diverted,
    number['arr_delay']::DOUBLE AS arr_delay,
    number['carrier_delay']::DOUBLE AS carrier_delay,
    number['weather_delay']::DOUBLE AS weather_delay,
    number['nas_delay']::DOUBLE AS nas_delay,
    number['security_delay']::DOUBLE AS security_delay,
    number['late_aircraft_delay']::DOUBLE AS late_aircraft_delay
FROM (
    SELECT map_from_entries(texts) AS text, map_from_entries(numbers) AS number
    FROM distinct_records
)
WHERE carrier IS NOT NULL AND airport IS NOT NULL AND arr_flights >= 0 AND arr_delay >= 0
