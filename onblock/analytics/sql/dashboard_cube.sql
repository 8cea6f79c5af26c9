SELECT
    grouping(year) = 1 AS all_years,
    grouping(carrier) = 1 AS all_carriers,
    grouping(iso_country) = 1 AS all_countries,
    year, carrier, iso_country,
    count(DISTINCT airport) AS airports,
    count(*) FILTER (arr_delay < 15) AS on_time_rows,
    coalesce(sum(arr_cancelled), 0)::BIGINT AS cancelled_flights,
    sum(total_delay) AS total_delay,
    sum(arr_flights)::BIGINT AS total_flights,
    coalesce(sum(arr_del15), 0)::BIGINT AS delayed_flights,
    100 * delayed_flights / nullif(total_flights, 0) AS delay_percentage
FROM facts LEFT JOIN standard_names ON dimension = 'airport' AND code = airport
GROUP BY CUBE (year, carrier, iso_country)
HAVING count(*) > 0
