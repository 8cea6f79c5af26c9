WITH league AS (
    SELECT
        date, carrier,
        sum(flights)::BIGINT AS total_flights,
        100 * sum(delayed) / sum(flights) AS delay_percentage,
        (rank() OVER (PARTITION BY date ORDER BY sum(delayed) / sum(flights)))::INT AS place
    FROM route_months
    GROUP BY date, carrier
    HAVING sum(flights) > 0
)
SELECT league.*, earlier.place AS previous_place
FROM league
LEFT JOIN league earlier
    ON earlier.carrier = league.carrier AND earlier.date = league.date - INTERVAL 1 MONTH
