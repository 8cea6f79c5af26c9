SELECT
    year, month,
    sum(arr_del15)::BIGINT AS delayed_flights,
    sum(arr_flights)::BIGINT AS total_flights,
    100 * delayed_flights / nullif(total_flights, 0) AS delay_percentage
FROM facts
WHERE carrier = 'AA'
GROUP BY year, month
