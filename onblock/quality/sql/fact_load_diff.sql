WITH old_side AS (
    SELECT
        year, month, carrier, airport,
        count(*) AS old_rows,
        coalesce(sum(arr_flights), 0)::BIGINT AS old_flights,
        coalesce(sum(arr_del15), 0)::BIGINT AS old_delayed
    FROM prior_coded_facts
    WHERE carrier IS NOT NULL AND airport IS NOT NULL
    GROUP BY ALL
),
new_side AS (
    SELECT
        year, month, carrier, airport,
        count(*) AS new_rows,
        sum(arr_flights)::BIGINT AS new_flights,
        coalesce(sum(arr_del15), 0)::BIGINT AS new_delayed
    FROM dated_facts
    GROUP BY ALL
)
SELECT
    year, month, carrier, airport,
    CASE WHEN old_rows IS NULL THEN 'added' WHEN new_rows IS NULL THEN 'removed' ELSE 'changed' END
        AS status,
    old_rows, old_flights, old_delayed, new_rows, new_flights, new_delayed
FROM (SELECT * FROM old_side FULL JOIN new_side USING (year, month, carrier, airport))
SEMI JOIN (SELECT year, month FROM old_side INTERSECT SELECT year, month FROM new_side)
    USING (year, month)
WHERE [old_rows, old_flights, old_delayed] IS DISTINCT FROM [new_rows, new_flights, new_delayed]
