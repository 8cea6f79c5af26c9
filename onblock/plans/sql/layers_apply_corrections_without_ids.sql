WITH corrected AS (
    SELECT raw.*, NULL::BIGINT AS delivery_id
    FROM raw_dataset raw
    ANTI JOIN current_versions latest
        ON latest.year = raw.year AND latest.month = raw.month AND latest.airport = raw.airport
        AND latest.carrier = upper(trim(raw.carrier, ' '))
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (filed_at, received_at, withdrawn)
    FROM report_feed
    WHERE NOT withdrawn AND delivery_id IN (SELECT delivery_id FROM current_versions)
)
SELECT
    * EXCLUDE (carrier_name, airport_name) REPLACE (upper(trim(carrier, ' ')) AS carrier),
    (arr_delay < 15)::INT AS on_time_flag,
    coalesce(carrier_delay, 0) + coalesce(weather_delay, 0) + coalesce(nas_delay, 0)
        + coalesce(security_delay, 0) + coalesce(late_aircraft_delay, 0) AS total_delay
FROM (SELECT DISTINCT * EXCLUDE (delivery_id) FROM corrected)
WHERE carrier IS NOT NULL AND airport IS NOT NULL AND arr_flights >= 0 AND arr_delay >= 0
