WITH causes AS (
    SELECT
        year, arr_del15,
        [*COLUMNS('(carrier|weather|nas|security|late_aircraft)_delay')] AS minutes,
        [*COLUMNS('_ct$')] AS counts
    FROM facts
)
SELECT
    year,
    sum(list_sum(minutes)) FILTER (list_count(minutes) = 5) AS total_delay_minutes,
    (sum(list_sum(counts)) FILTER (list_count(counts) = 5))::BIGINT AS total_delayed_flights,
    round(
        (sum(minutes[1]) + sum(minutes[2]) + sum(minutes[3]) + sum(minutes[4]) + sum(minutes[5]))
        / nullif(sum(arr_del15), 0),
        2
    ) AS average_delay_per_delayed_flight
FROM causes
GROUP BY year
HAVING year >= 2000
