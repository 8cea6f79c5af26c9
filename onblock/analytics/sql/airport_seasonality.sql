SELECT
    airport,
    month(date)::INT AS month,
    count(DISTINCT year(date))::INT AS years,
    sum(flights)::BIGINT AS total_flights,
    sum(delayed)::BIGINT AS delayed_flights,
    100 * sum(delayed) / nullif(sum(flights), 0) AS delay_percentage,
    delay_percentage / nullif(any_value(all_year), 0) AS seasonal_index
FROM route_months
JOIN (
    SELECT airport, 100 * sum(delayed) / nullif(sum(flights), 0) AS all_year
    FROM route_months
    GROUP BY ALL
) USING (airport)
GROUP BY airport, month(date)
