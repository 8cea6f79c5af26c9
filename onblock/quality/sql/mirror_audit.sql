SELECT
    * EXCLUDE (is_copy),
    count(*) FILTER (NOT is_copy) AS parquet_rows,
    count(*) FILTER (is_copy) AS database_rows
FROM (
    SELECT 'raw_dataset' AS table_name, false AS is_copy, * FROM raw_dataset
    UNION ALL BY NAME
    SELECT 'raw_dataset' AS table_name, true AS is_copy, * FROM mirror_raw_dataset
    UNION ALL BY NAME
    SELECT 'carrier_lookup' AS table_name, false AS is_copy, * FROM carrier_lookup
    UNION ALL BY NAME
    SELECT 'carrier_lookup' AS table_name, true AS is_copy, * FROM mirror_carrier_lookup
    UNION ALL BY NAME
    SELECT 'airport_lookup' AS table_name, false AS is_copy, * FROM airport_lookup
    UNION ALL BY NAME
    SELECT 'airport_lookup' AS table_name, true AS is_copy, * FROM mirror_airport_lookup
)
GROUP BY ALL
HAVING parquet_rows <> database_rows
