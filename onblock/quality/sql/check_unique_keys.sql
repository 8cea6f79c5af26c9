WITH rules (table_name, column_name) AS (
    VALUES
        ('prior_dim_carrier', 'carrier_id'), ('prior_dim_carrier', 'carrier'),
        ('prior_dim_airport', 'airport_id'), ('prior_dim_airport', 'airport'),
        ('prior_fact', 'flight_id')
),
cells AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, value) AS occurrences
    FROM (
        SELECT dimension AS column_name, code AS value FROM prior_members
        UNION ALL SELECT dimension || '_id', member_id::VARCHAR FROM prior_members
        UNION ALL SELECT 'flight_id', flight_id::VARCHAR FROM prior_fact
    )
)
SELECT
    table_name, column_name,
    count(occurrences) AS row_count,
    count(occurrences) - count(value) AS null_rows,
    count(DISTINCT value) FILTER (occurrences > 1) AS repeated_values,
    count(value) - count(DISTINCT value) AS surplus_rows,
    count(value) = count(DISTINCT value) AS passed
FROM rules LEFT JOIN cells USING (column_name)
GROUP BY ALL
