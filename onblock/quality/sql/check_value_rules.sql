WITH verdicts AS (
    SELECT
        month BETWEEN 1 AND 12 AS month_range,
        year BETWEEN 1000 AND 9999 AS year_range,
        CASE
            WHEN list_count([*COLUMNS('^arr_|_ct$|_delay$')]) = 15
            THEN list_min([*COLUMNS('^arr_|_ct$|_delay$')]) >= 0
        END AS not_negative,
        arr_del15::BIGINT + arr_cancelled + arr_diverted <= arr_flights AS flights_cover,
        carrier_ct::BIGINT + weather_ct + nas_ct + security_ct + late_aircraft_ct = arr_del15
            AS cause_counts,
        abs(
            carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay
            - arr_delay
        ) <= 0.01 AS cause_minutes
    FROM raw_dataset
)
SELECT rule, counts[1] AS passed_rows, counts[2] AS failed_rows, counts[3] AS unknown_rows
FROM (
    UNPIVOT (
        SELECT [
            count(nullif(COLUMNS(*), false)),
            count(nullif(COLUMNS(*), true)),
            count(1) - count(COLUMNS(*))
        ]
        FROM verdicts
    )
    ON COLUMNS(*) INTO NAME rule VALUE counts
)
