SELECT
    file_name, position, column_name,
    CASE
        WHEN count(value) = 0 THEN 'string'
        WHEN NOT bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'string'
        WHEN bool_or(value LIKE '%.%') THEN 'double'
        WHEN count(try_cast(value AS INT)) = count(value) THEN 'int'
        WHEN count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
        ELSE 'double'
    END AS inferred_type,
    count(value) AS filled,
    count(line_no) - count(value) AS empty
FROM (
    SELECT file_name, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name
    FROM headers
)
LEFT JOIN (
    SELECT
        file_name, line_no,
        generate_subscripts(fields, 1)::INT AS position,
        nullif(unnest(fields), '') AS value
    FROM records
    WHERE is_sound
) USING (file_name, position)
GROUP BY ALL
