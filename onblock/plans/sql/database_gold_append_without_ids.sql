SELECT
    carrier, airport,
    count(*) AS fact_rows,
    sum(arr_flights)::BIGINT AS total_flights,
    sum(arr_delay) AS delay_minutes
FROM facts
GROUP BY ALL
