SELECT
    carrier,
    year(date)::INT AS year,
    count(*) AS cells,
    sum(flights)::BIGINT AS total_flights,
    sum(delayed)::BIGINT AS delayed_flights,
    sum(expected) AS expected_delayed,
    sum(delayed) / nullif(sum(expected), 0) AS delay_ratio
FROM (
    SELECT own.*, sum(own.flights * rival.delayed::DOUBLE) / sum(rival.flights) AS expected
    FROM route_months own
    JOIN route_months rival
        ON rival.airport = own.airport AND rival.date = own.date AND rival.carrier <> own.carrier
    WHERE own.flights > 0
    GROUP BY ALL
    HAVING sum(rival.flights) > 0
)
GROUP BY ALL
