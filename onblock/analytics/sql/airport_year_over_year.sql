WITH airport_months AS (
    SELECT
        airport, date,
        sum(flights)::BIGINT AS total_flights,
        sum(delayed)::BIGINT AS delayed_flights,
        100 * sum(delayed) / nullif(sum(flights), 0) AS delay_percentage
    FROM route_months
    GROUP BY ALL
)
SELECT
    later.*,
    earlier.total_flights AS previous_flights,
    earlier.delay_percentage AS previous_percentage,
    later.delay_percentage - earlier.delay_percentage AS change_points
FROM airport_months later
LEFT JOIN airport_months earlier
    ON earlier.airport = later.airport AND earlier.date = later.date - INTERVAL 1 YEAR
