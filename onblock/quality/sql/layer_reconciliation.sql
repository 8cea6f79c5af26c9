SELECT
    year, month,
    count(*) FILTER (kind = 'raw') AS raw_rows,
    count(*) FILTER (kind = 'raw') - count(*) FILTER (kind <> 'raw') AS duplicate_rows,
    count(*) FILTER (kind = 'missing') AS missing_rows,
    count(*) FILTER (kind = 'corrupt') AS corrupt_rows,
    count(*) FILTER (kind = 'keyless') AS keyless_rows,
    count(*) FILTER (kind = 'fact') AS fact_rows,
    coalesce(sum(arr_flights) FILTER (kind = 'raw'), 0)::BIGINT AS raw_flights,
    coalesce(sum(arr_flights) FILTER (kind = 'fact'), 0)::BIGINT AS fact_flights
FROM (
    SELECT *, 'raw' AS kind FROM raw_dataset
    UNION ALL
    SELECT DISTINCT
        *,
        CASE
            WHEN arr_flights IS NULL THEN 'missing'
            WHEN arr_flights < 0 OR arr_delay IS NULL OR arr_delay < 0 THEN 'corrupt'
            WHEN carrier IS NULL OR airport IS NULL THEN 'keyless'
            ELSE 'fact'
        END
    FROM raw_dataset
)
GROUP BY ALL
