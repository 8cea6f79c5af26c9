SELECT
    year,
    quarter(date)::INT AS quarter,
    sum(arr_flights)::BIGINT AS total_flights,
    count(DISTINCT (carrier, airport)) AS routes,
    count(DISTINCT airport) AS airports
FROM dated_facts
WHERE arr_flights > 0
GROUP BY ROLLUP (year, quarter(date)::INT)
HAVING count(*) > 0
