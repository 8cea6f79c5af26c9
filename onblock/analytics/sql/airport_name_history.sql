WITH monthly AS (
    SELECT airport, date, airport_name
    FROM silver
    WHERE date IS NOT NULL AND airport IS NOT NULL AND airport_name <> ''
    GROUP BY airport, date, airport_name
    QUALIFY 1 = row_number() OVER (PARTITION BY airport, date ORDER BY count(*) DESC, airport_name)
),
changes AS (
    SELECT *, row_number() OVER in_time AS nth, count(*) OVER (PARTITION BY airport) AS reported
    FROM monthly
    WINDOW in_time AS (PARTITION BY airport ORDER BY date)
    QUALIFY airport_name IS DISTINCT FROM lag(airport_name) OVER in_time
)
SELECT
    airport,
    (row_number() OVER in_time)::INT AS version,
    airport_name,
    date AS valid_from,
    lead(date) OVER in_time AS valid_to,
    (coalesce(lead(nth) OVER in_time, reported + 1) - nth)::INT AS months
FROM changes
WINDOW in_time AS (PARTITION BY airport ORDER BY date)
