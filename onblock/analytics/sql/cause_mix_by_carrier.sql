SELECT
    carrier, year, cause, delayed_flights, delay_minutes,
    delay_minutes / nullif(sum(delay_minutes) OVER (PARTITION BY carrier, year), 0)
        AS minutes_share,
    delay_minutes / nullif(delayed_flights, 0) AS minutes_per_flight,
    1 = row_number() OVER (PARTITION BY carrier, year ORDER BY delay_minutes DESC, listed_at)
        AS is_leading
FROM (
    SELECT
        carrier, year, cause, listed_at,
        coalesce(sum(flights), 0)::BIGINT AS delayed_flights,
        coalesce(sum(minutes), 0) AS delay_minutes
    FROM (
        SELECT
            carrier, year,
            unnest(range(5)) AS listed_at,
            unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS cause,
            unnest([carrier_ct, weather_ct, nas_ct, security_ct, late_aircraft_ct]) AS flights,
            unnest([carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay])
                AS minutes
        FROM facts
    )
    GROUP BY ALL
)
