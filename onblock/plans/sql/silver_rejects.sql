SELECT *, 'duplicate' AS reason
FROM (SELECT * FROM raw_dataset EXCEPT ALL SELECT DISTINCT * FROM raw_dataset)
UNION ALL
SELECT DISTINCT
    *,
    CASE
        WHEN arr_flights IS NULL THEN 'missing_flights'
        WHEN arr_flights < 0 THEN 'negative_flights'
        WHEN arr_delay IS NULL THEN 'missing_delay'
        WHEN arr_delay < 0 THEN 'negative_delay'
    END AS reason
FROM raw_dataset
WHERE reason IS NOT NULL
