WITH named AS (SELECT dimension, code FROM lookups WHERE name IS NOT NULL)
SELECT
    *,
    EXISTS (
        SELECT 1 FROM named
        WHERE named.dimension = missed.dimension AND named.code = upper(trim(missed.code, ' '))
    ) AS matches_if_cleaned
FROM (
    SELECT dimension, code, count(*) AS silver_rows, sum(arr_flights)::BIGINT AS total_flights
    FROM silver_codes ANTI JOIN named USING (dimension, code)
    WHERE code IS NOT NULL
    GROUP BY ALL
) missed
