WITH minutes AS (
    SELECT
        airport,
        sum(greatest(COLUMNS('(carrier|weather|nas|security|late_aircraft)_delay'), 0))
            AS "\1_share"
    FROM facts
    GROUP BY airport
)
SELECT airport, COLUMNS('_share$') / total
FROM (SELECT *, list_sum([*COLUMNS('_share$')]) AS total FROM minutes)
WHERE total > 0
