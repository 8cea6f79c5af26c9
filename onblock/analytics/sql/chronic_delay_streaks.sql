WITH bad_months AS (
    SELECT * FROM route_months
    WINDOW network AS (PARTITION BY date)
    QUALIFY share > 100 * sum(delayed) OVER network / sum(flights) OVER network
),
starts AS (
    SELECT
        *,
        lag(date) OVER (PARTITION BY carrier, airport ORDER BY date)
            IS DISTINCT FROM date - INTERVAL 1 MONTH AS is_start
    FROM bad_months
)
SELECT
    carrier, airport, streak_start,
    max(date) AS streak_end,
    count(*)::INT AS months,
    sum(flights)::BIGINT AS total_flights,
    sum(delayed)::BIGINT AS delayed_flights
FROM (
    SELECT
        *,
        max(date) FILTER (is_start) OVER (PARTITION BY carrier, airport ORDER BY date)
            AS streak_start
    FROM starts
)
GROUP BY ALL
HAVING count(*) >= 3
