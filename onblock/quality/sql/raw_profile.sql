WITH cells AS (
    SELECT *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_dataset)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
)
SELECT
    column_name,
    CASE
        WHEN position BETWEEN 3 AND 6 THEN 'string' WHEN position >= 16 THEN 'double' ELSE 'int'
    END AS data_type,
    count(cells.column_name) AS row_count,
    CASE
        WHEN position >= 16 OR column_name IN ('carrier', 'airport', 'arr_flights')
        THEN row_count - count(nullif(value, ''))
    END AS null_or_empty,
    min(try_cast(value AS DOUBLE)) FILTER (position >= 16) AS min_value,
    max(try_cast(value AS DOUBLE)) FILTER (position >= 16) AS max_value,
    avg(try_cast(value AS DOUBLE)) FILTER (position >= 16) AS avg_value,
    CASE
        WHEN column_name IN ('carrier', 'airport')
        THEN coalesce(list_sort(list(DISTINCT value) FILTER (value <> ''))[:10], [])
    END AS samples
FROM report_columns LEFT JOIN cells USING (column_name)
GROUP BY column_name, position
