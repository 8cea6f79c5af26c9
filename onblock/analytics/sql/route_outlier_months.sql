SELECT
    carrier, airport, date,
    share AS delay_percentage,
    middle AS median_percentage,
    0.6745 * (share - middle) / nullif(median(abs(share - middle)) OVER route, 0) AS score
FROM (
    SELECT *, median(share) OVER (PARTITION BY carrier, airport) AS middle
    FROM route_months
    WHERE flights > 0
)
WINDOW route AS (PARTITION BY carrier, airport)
QUALIFY count(*) OVER route >= 12 AND abs(score) > 3.5
