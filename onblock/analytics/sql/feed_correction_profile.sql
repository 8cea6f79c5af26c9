WITH first_versions AS (
    SELECT * FROM keyed_deliveries
    QUALIFY 1 = row_number() OVER (
        PARTITION BY year, month, carrier, airport ORDER BY filed_at, delivery_id
    )
),
outcomes AS (
    SELECT
        carrier, c.live,
        f.arr_flights AS first_flights, coalesce(f.arr_del15, 0) AS first_delayed,
        c.arr_flights AS flights, coalesce(c.arr_del15, 0) AS delayed,
        c.live AND (flights <> first_flights OR delayed <> first_delayed) AS is_restated,
        (epoch_us(c.filed_at) - epoch_us(f.filed_at)) / 86400e6 AS days
    FROM first_versions f JOIN current_versions c USING (year, month, carrier, airport)
    WHERE f.live
)
SELECT
    carrier,
    count(*) AS reports,
    count(*) FILTER (is_restated) AS restated,
    count(*) FILTER (NOT live) AS taken_back,
    avg(days) FILTER (is_restated OR NOT live) AS days_to_settle,
    100 * sum(first_delayed) / nullif(sum(first_flights), 0) AS first_percentage,
    100 * sum(delayed) FILTER (live) / nullif(sum(flights) FILTER (live), 0) AS current_percentage,
    current_percentage - first_percentage AS change_points
FROM outcomes
GROUP BY carrier
