SELECT
    carrier, year,
    count(*) AS fact_rows,
    count(*) AS flight_ids,
    count(DISTINCT airport) AS airports,
    sum(arr_flights)::BIGINT AS total_flights,
    sum(total_delay) AS total_delay
FROM facts
GROUP BY ALL
