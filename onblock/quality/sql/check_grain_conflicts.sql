SELECT
    year, month, carrier, airport,
    count(*) AS fact_rows,
    count(DISTINCT [*COLUMNS('^arr_|_ct$|_delay$')]) AS versions,
    min(arr_flights) AS min_flights,
    max(arr_flights) AS max_flights,
    (sum(arr_flights) - max(arr_flights))::BIGINT AS surplus_flights
FROM facts
GROUP BY ALL
HAVING count(*) > 1
