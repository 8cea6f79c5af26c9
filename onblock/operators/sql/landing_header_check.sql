SELECT
    file_name, column_name,
    position AS expected_position,
    list_position(names, column_name) AS actual_position,
    CASE
        WHEN position = actual_position THEN 'ok'
        WHEN position <> actual_position THEN 'moved'
        WHEN position IS NULL THEN 'unknown'
        ELSE 'missing'
    END AS status,
    file_accepted
FROM (
    SELECT DISTINCT
        *, unnest(names || (SELECT list(column_name) FROM report_columns)) AS column_name
    FROM headers
)
LEFT JOIN report_columns USING (column_name)
WHERE column_name <> ''
