WITH file_columns AS (
    SELECT file_name, column_name, list_position(names, column_name) AS place, position
    FROM (
        SELECT *, unnest(list_distinct(names || (SELECT list(column_name) FROM report_columns)))
            AS column_name
        FROM headers
    )
    LEFT JOIN report_columns USING (column_name)
    WHERE column_name <> ''
),
cells AS (
    SELECT
        file_name, column_name, place, position, line_no,
        nullif(fields[place], '') AS value,
        CASE WHEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') THEN value::DOUBLE END AS number,
        CASE
            WHEN value IS NULL OR position IS NULL OR position BETWEEN 3 AND 6 THEN false
            WHEN number IS NULL THEN true
            ELSE position < 16 AND (number <> trunc(number) OR try_cast(number AS INT) IS NULL)
        END AS misfits
    FROM file_columns LEFT JOIN (FROM records WHERE is_sound) USING (file_name)
)
SELECT
    file_name, column_name,
    CASE
        WHEN place IS NULL THEN 'absent'
        WHEN position IS NULL THEN 'extra'
        WHEN bool_or(misfits) THEN 'mistyped'
        ELSE 'ok'
    END AS status,
    CASE
        WHEN place IS NULL THEN NULL
        WHEN count(value) = 0 OR count(number) < count(value) THEN 'string'
        WHEN bool_or(value LIKE '%.%') THEN 'double'
        WHEN count(try_cast(value AS INT)) = count(value) THEN 'int'
        WHEN count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
        ELSE 'double'
    END AS inferred_type,
    count(line_no) AS row_count,
    CASE WHEN place IS NOT NULL THEN count(line_no) - count(value) END AS empty_values,
    CASE WHEN place IS NOT NULL THEN count(*) FILTER (misfits) END AS misfit_values,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS avg_value
FROM cells
GROUP BY file_name, column_name, place, position
