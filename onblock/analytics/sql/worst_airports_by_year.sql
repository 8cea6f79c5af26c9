SELECT
    year,
    (row_number() OVER (PARTITION BY year ORDER BY delay_percentage DESC, airport))::INT AS place,
    * EXCLUDE (year)
FROM (
    SELECT
        year(date)::INT AS year, airport,
        sum(flights)::BIGINT AS total_flights,
        sum(delayed)::BIGINT AS delayed_flights,
        100 * sum(delayed) / sum(flights) AS delay_percentage
    FROM route_months
    GROUP BY ALL
    HAVING sum(flights) >= 1000
)
QUALIFY place <= 10
