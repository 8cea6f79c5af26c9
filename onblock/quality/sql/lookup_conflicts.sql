SELECT
    dimension AS lookup, kind, value,
    list_sort(list(DISTINCT variant)) AS variants,
    count(*) AS lookup_rows
FROM (
    SELECT dimension, 'code' AS kind, code AS value, name AS variant FROM lookups
    UNION ALL
    SELECT dimension, 'name', name, code FROM lookups
)
WHERE value IS NOT NULL AND variant IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT variant) > 1
