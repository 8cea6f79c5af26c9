-- Terms that the cross-check statements in the packages' sql folders share (DuckDB dialect).
WITH
silver AS (
    SELECT
        * REPLACE (
            upper(trim(carrier, ' ')) AS carrier,
            upper(trim(carrier_name, ' ')) AS carrier_name,
            upper(trim(airport_name, ' ')) AS airport_name
        ),
        CASE
            WHEN year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12
            THEN make_date(year, month, 1)
        END AS date
    FROM (SELECT DISTINCT * FROM raw_dataset)
    WHERE arr_flights >= 0 AND arr_delay >= 0
),
facts AS (
    SELECT
        *,
        (arr_delay < 15)::INT AS on_time_flag,
        coalesce(carrier_delay, 0) + coalesce(weather_delay, 0) + coalesce(nas_delay, 0)
            + coalesce(security_delay, 0) + coalesce(late_aircraft_delay, 0) AS total_delay
    FROM silver
    WHERE carrier IS NOT NULL AND airport IS NOT NULL
),
dated_facts AS (SELECT * FROM facts WHERE date IS NOT NULL),
route_months AS (
    SELECT
        carrier, airport, date,
        sum(arr_flights)::BIGINT AS flights,
        coalesce(sum(arr_del15), 0)::BIGINT AS delayed,
        100 * delayed / nullif(flights, 0) AS share
    FROM dated_facts
    GROUP BY carrier, airport, date
),
lookups AS (
    SELECT
        'carrier' AS dimension, upper(trim(carrier, ' ')) AS code,
        upper(trim(carrier_name, ' ')) AS name, NULL::VARCHAR AS iso_country
    FROM carrier_lookup
    UNION ALL
    SELECT
        'airport', upper(trim(iata_code, ' ')),
        upper(trim(name, ' ')), upper(trim(iso_country, ' '))
    FROM airport_lookup
),
standard_names AS (
    SELECT dimension, code, min(name) AS name, min(iso_country) AS iso_country
    FROM lookups
    GROUP BY ALL
),
silver_codes AS (
    SELECT 'carrier' AS dimension, carrier AS code, carrier_name AS name, arr_flights FROM silver
    UNION ALL
    SELECT 'airport', airport, airport_name, arr_flights FROM silver
),
code_names AS (
    SELECT dimension, code, coalesce(min(listed.name), min(reported.name)) AS name
    FROM silver_codes reported LEFT JOIN standard_names listed USING (dimension, code)
    WHERE code IS NOT NULL
    GROUP BY ALL
),
named_facts AS (
    SELECT facts.* REPLACE (c.name AS carrier_name, a.name AS airport_name)
    FROM facts
    JOIN code_names c ON c.dimension = 'carrier' AND c.code = carrier
    JOIN code_names a ON a.dimension = 'airport' AND a.code = airport
),
prior_members AS (
    SELECT 'carrier' AS dimension, carrier_id AS member_id, carrier AS code, carrier_name AS name
    FROM prior_dim_carrier
    UNION ALL
    SELECT 'airport', airport_id, airport, airport_name FROM prior_dim_airport
),
prior_coded_facts AS (
    SELECT prior_fact.*, carrier, airport
    FROM prior_fact
    LEFT JOIN prior_dim_carrier USING (carrier_id)
    LEFT JOIN prior_dim_airport USING (airport_id)
),
keyed_deliveries AS (
    SELECT DISTINCT * REPLACE (upper(trim(carrier, ' ')) AS carrier),
        coalesce(NOT withdrawn AND arr_flights >= 0 AND arr_delay >= 0, false) AS live
    FROM report_feed
    WHERE year IS NOT NULL AND month IS NOT NULL AND carrier IS NOT NULL AND airport IS NOT NULL
),
current_versions AS (
    SELECT * FROM keyed_deliveries
    QUALIFY 1 = row_number() OVER (
        PARTITION BY year, month, carrier, airport ORDER BY filed_at DESC, delivery_id DESC
    )
),
report_columns AS (
    SELECT unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position
    FROM (
        SELECT [
            'year', 'month', 'carrier', 'carrier_name', 'airport', 'airport_name', 'arr_flights',
            'arr_del15', 'carrier_ct', 'weather_ct', 'nas_ct', 'security_ct', 'late_aircraft_ct',
            'arr_cancelled', 'arr_diverted', 'arr_delay', 'carrier_delay', 'weather_delay',
            'nas_delay', 'security_delay', 'late_aircraft_delay'
        ] AS names
    )
),
split_lines AS (
    SELECT
        *,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN [
            CASE WHEN field LIKE ',"%' THEN replace(field[3:-2], '""', '"') ELSE field[2:] END
            FOR field IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^",]*)')
        ] END AS fields
    FROM landing_lines
),
headers AS (
    SELECT
        file_name,
        coalesce([lower(trim(field, ' ')) FOR field IN fields], []) AS names,
        list_has_all(names, [
            'arr_delay', 'carrier_delay', 'weather_delay', 'nas_delay', 'security_delay',
            'late_aircraft_delay'
        ]) AS file_accepted
    FROM split_lines
    WHERE is_header
),
records AS (
    SELECT *, coalesce(len(fields) = len(names), false) AS is_sound
    FROM split_lines JOIN headers USING (file_name)
    WHERE NOT is_header AND line_text <> ''
),
record_values AS (
    SELECT
        file_name, line_no, column_name,
        nullif(fields[list_position(names, column_name)], '') AS value,
        CASE
            WHEN value IS NULL OR position BETWEEN 3 AND 6 THEN true
            WHEN position >= 16 THEN regexp_full_match(value, '-?[0-9]{1,9}(\.[0-9]+)?')
            ELSE regexp_full_match(value, '-?[0-9]{1,9}')
        END AS is_readable
    FROM (SELECT *, unnest(range(1, 22)) AS position FROM records WHERE is_sound AND file_accepted)
    JOIN report_columns USING (position)
),
accepted_records AS (
    SELECT file_name, line_no, map(list(column_name), list(value)) AS field
    FROM record_values
    GROUP BY ALL
    HAVING bool_and(is_readable)
)
