WITH route_years AS (
    SELECT
        carrier, airport, year,
        sum(arr_flights) / sum(sum(arr_flights)) OVER (PARTITION BY carrier, year) AS weight,
        100 * coalesce(sum(arr_del15), 0) / sum(arr_flights) AS rate
    FROM dated_facts
    GROUP BY carrier, airport, year
    HAVING sum(arr_flights) > 0
),
paired AS (
    SELECT
        carrier, year, b.weight AS w0, n.weight AS w1, b.rate AS r0, n.rate AS r1,
        sum(b.weight * b.rate) OVER (PARTITION BY carrier, year) AS overall0,
        sum(n.weight * n.rate) OVER (PARTITION BY carrier, year) AS overall1,
        (overall0 + overall1) / 2 AS mean
    FROM route_years n
    FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM route_years) b
        USING (carrier, airport, year)
)
SELECT
    carrier, year,
    count(w0 + w1) AS kept_routes,
    count(*) - count(w0) AS opened_routes,
    count(*) - count(w1) AS closed_routes,
    min(overall1) AS delay_percentage,
    min(overall1 - overall0) AS change_points,
    coalesce(sum((w0 + w1) / 2 * (r1 - r0)), 0) AS performance_points,
    coalesce(sum((w1 - w0) * ((r0 + r1) / 2 - mean)), 0) AS mix_points,
    coalesce(sum(w1 * (r1 - mean)) FILTER (w0 IS NULL), 0) AS opening_points,
    coalesce(sum(w0 * (mean - r0)) FILTER (w1 IS NULL), 0) AS closing_points
FROM paired
WHERE mean IS NOT NULL
GROUP BY carrier, year
