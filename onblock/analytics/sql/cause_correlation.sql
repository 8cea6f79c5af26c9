WITH names AS (
    SELECT column_name FROM report_columns WHERE position >= 14 AND column_name <> 'arr_delay'
),
rates AS MATERIALIZED (
    SELECT fact, column_name, value / arr_flights AS rate
    FROM (SELECT *, row_number() OVER () AS fact FROM facts WHERE arr_flights > 0)
    UNPIVOT (value FOR column_name IN (
        arr_cancelled, arr_diverted, carrier_delay, late_aircraft_delay, nas_delay,
        security_delay, weather_delay
    ))
),
measured AS (
    SELECT
        a.column_name AS column_a, b.column_name AS column_b,
        count(*) AS fact_rows,
        CASE
            WHEN count(DISTINCT a.rate) > 1 AND count(DISTINCT b.rate) > 1 THEN corr(a.rate, b.rate)
        END AS correlation
    FROM rates a JOIN rates b USING (fact)
    GROUP BY ALL
)
SELECT
    a.column_name AS column_a, b.column_name AS column_b,
    coalesce(fact_rows, 0) AS fact_rows, correlation
FROM names a
JOIN names b ON a.column_name < b.column_name
LEFT JOIN measured ON measured.column_a = a.column_name AND measured.column_b = b.column_name
