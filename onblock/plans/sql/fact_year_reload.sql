SELECT
    year, month, reloaded,
    count(*) AS fact_rows,
    coalesce(sum(arr_flights), 0)::BIGINT AS total_flights,
    coalesce(sum(arr_delay), 0) AS delay_minutes
FROM (
    SELECT year, month, arr_flights, arr_delay, true AS reloaded FROM dated_facts
    UNION ALL
    SELECT year, month, arr_flights, arr_delay, false
    FROM prior_fact ANTI JOIN dated_facts USING (year)
)
GROUP BY ALL
