WITH sides AS (
    SELECT
        upper(trim(carrier, ' ')) AS carrier, delivery_id IS NOT NULL AS is_new,
        COLUMNS('^arr_|_ct$|_delay$')::DOUBLE
    FROM (FROM raw_dataset UNION ALL BY NAME SELECT DISTINCT * FROM report_feed WHERE NOT withdrawn)
),
cells AS (
    FROM (
        FROM sides WHERE carrier IS NOT NULL
        UNION ALL
        SELECT * REPLACE (NULL AS carrier) FROM sides
    ) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (carrier, is_new))))
    UNION ALL
    SELECT NULL, NULL, column_name, NULL FROM report_columns WHERE position > 6
),
shares AS (
    SELECT
        *,
        count(value) FILTER (is_new) OVER (series ORDER BY value)
            / nullif(count(value) FILTER (is_new) OVER series, 0)
        - count(value) FILTER (NOT is_new) OVER (series ORDER BY value)
            / nullif(count(value) FILTER (NOT is_new) OVER series, 0) AS gap
    FROM cells
    WINDOW series AS (PARTITION BY carrier, measure)
)
SELECT
    carrier, measure,
    count(value) FILTER (NOT is_new) AS old_values,
    count(value) FILTER (is_new) AS new_values,
    count(*) FILTER (NOT is_new AND value IS NULL) AS old_nulls,
    count(*) FILTER (is_new AND value IS NULL) AS new_nulls,
    max(abs(gap)) AS distance
FROM shares
GROUP BY ALL
