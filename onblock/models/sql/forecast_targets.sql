SELECT
    carrier, airport, date,
    sum(arr_flights)::BIGINT AS total_flights,
    100 * sum(arr_del15) / sum(arr_flights) AS actual_percentage
FROM dated_facts
WHERE arr_flights > 0 AND arr_del15 BETWEEN 0 AND arr_flights AND year >= 2005
GROUP BY ALL
