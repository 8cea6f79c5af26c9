WITH route_years AS (
    SELECT
        airport, year(date)::INT AS year, carrier,
        sum(flights) AS own_flights,
        sum(delayed) AS own_delayed
    FROM route_months
    GROUP BY ALL
    HAVING own_flights > 0
),
shares AS (
    SELECT
        *,
        own_flights / sum(own_flights) OVER airport_year AS own_share,
        row_number() OVER (airport_year ORDER BY own_flights DESC, carrier) = 1 AS leads
    FROM route_years
    WINDOW airport_year AS (PARTITION BY airport, year)
)
SELECT
    airport, year,
    count(*) AS carriers,
    sum(own_flights)::BIGINT AS total_flights,
    sum(own_share * own_share) AS concentration,
    min(carrier) FILTER (leads) AS leading_carrier,
    max(own_share) AS leading_share,
    100 * sum(own_delayed) FILTER (leads) / sum(own_flights) FILTER (leads) AS leader_percentage,
    100 * sum(own_delayed) FILTER (NOT leads) / sum(own_flights) FILTER (NOT leads)
        AS others_percentage
FROM shares
GROUP BY airport, year
