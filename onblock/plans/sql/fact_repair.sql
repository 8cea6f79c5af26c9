SELECT
    min(flight_id) AS flight_id, year, month, a.id AS airport_id, c.id AS carrier_id,
    stored.* EXCLUDE (flight_id, year, month, airport_id, carrier_id, carrier, airport),
    count(*) AS copies
FROM prior_coded_facts stored
JOIN (SELECT carrier, min(carrier_id) AS id FROM prior_dim_carrier GROUP BY ALL) c USING (carrier)
JOIN (SELECT airport, min(airport_id) AS id FROM prior_dim_airport GROUP BY ALL) a USING (airport)
GROUP BY ALL
