SELECT
    carrier, airport, latest.date,
    count(*)::INT AS months,
    sum(covered.flights)::BIGINT AS total_flights,
    sum(covered.delayed)::BIGINT AS delayed_flights,
    100 * sum(covered.delayed) / nullif(sum(covered.flights), 0) AS delay_percentage
FROM route_months latest JOIN route_months covered USING (carrier, airport)
WHERE date_diff('month', covered.date, latest.date) BETWEEN 0 AND 11
GROUP BY ALL
