SELECT
    year,
    sum(list_sum(minutes)) FILTER (list_count(minutes) = 5) AS total_delay_minutes,
    (sum(list_sum(counts)) FILTER (list_count(counts) = 5))::BIGINT AS total_delayed_flights,
    round(total_delay_minutes / nullif(sum(arr_del15), 0), 2) AS average_delay_per_delayed_flight
FROM (
    SELECT
        year, arr_del15,
        [*COLUMNS('(carrier|weather|nas|security|late_aircraft)_delay')] AS minutes,
        [*COLUMNS('_ct$')] AS counts
    FROM facts
)
GROUP BY year
HAVING year >= 2000
