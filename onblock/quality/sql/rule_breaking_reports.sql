SELECT
    * EXCLUDE (measures),
    [rule FOR rule IN [
        CASE WHEN month NOT BETWEEN 1 AND 12 THEN 'month_range' END,
        CASE WHEN year NOT BETWEEN 1000 AND 9999 THEN 'year_range' END,
        CASE WHEN list_min(measures) < 0 AND list_count(measures) = 15 THEN 'not_negative' END,
        CASE
            WHEN arr_del15::BIGINT + arr_cancelled + arr_diverted > arr_flights
            THEN 'flights_cover'
        END,
        CASE
            WHEN carrier_ct::BIGINT + weather_ct + nas_ct + security_ct + late_aircraft_ct
                <> arr_del15
            THEN 'cause_counts'
        END,
        CASE
            WHEN abs(
                carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay
                - arr_delay
            ) > 0.01
            THEN 'cause_minutes'
        END
    ] IF rule IS NOT NULL] AS broken_rules
FROM (SELECT *, list_value(*COLUMNS('^arr_|_ct$|_delay$')) AS measures FROM raw_dataset)
WHERE len(broken_rules) > 0
