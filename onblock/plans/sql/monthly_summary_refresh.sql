SELECT
    year, month, carrier,
    count(*) AS reports,
    sum(arr_flights)::BIGINT AS total_flights,
    coalesce(sum(arr_del15), 0)::BIGINT AS delayed_flights,
    100 * delayed_flights / nullif(total_flights, 0) AS delay_percentage
FROM (
    SELECT * FROM facts ANTI JOIN current_versions USING (year, month, carrier, airport)
    UNION ALL BY NAME
    SELECT * FROM current_versions WHERE live
)
GROUP BY year, month, carrier
