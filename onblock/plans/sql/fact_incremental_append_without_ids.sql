SELECT flight_id AS stored_id, year, month, carrier, airport, arr_flights, arr_delay
FROM prior_coded_facts
UNION ALL
SELECT NULL, year, month, carrier, airport, arr_flights, arr_delay
FROM facts
WHERE NOT EXISTS (
    SELECT 1
    FROM prior_coded_facts stored
    WHERE stored.carrier = facts.carrier AND stored.airport = facts.airport
        AND stored.year IS NOT DISTINCT FROM facts.year
        AND stored.month IS NOT DISTINCT FROM facts.month
)
