WITH uses AS (
    SELECT 'carrier' AS dimension, carrier_id AS member_id, arr_flights FROM prior_fact
    UNION ALL
    SELECT 'airport', airport_id, arr_flights FROM prior_fact
),
findings AS (
    SELECT unnest(['carrier', 'airport']) AS dimension
    UNION ALL BY NAME
    SELECT 'use' AS kind, * FROM uses
    UNION ALL BY NAME
    SELECT 'orphan' AS kind, *
    FROM uses ANTI JOIN prior_members USING (dimension, member_id)
    WHERE member_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'unused' AS kind, dimension
    FROM prior_members ANTI JOIN uses USING (dimension, member_id)
)
SELECT
    dimension || '_id' AS foreign_key,
    count(*) FILTER (kind = 'use') AS fact_rows,
    count(*) FILTER (kind = 'use' AND member_id IS NULL) AS null_rows,
    count(*) FILTER (kind = 'orphan') AS orphan_rows,
    count(DISTINCT member_id) FILTER (kind = 'orphan') AS orphan_ids,
    coalesce(sum(arr_flights) FILTER (kind = 'orphan'), 0)::BIGINT AS orphan_flights,
    count(*) FILTER (kind = 'unused') AS unused_members,
    orphan_rows = 0 AS passed
FROM findings
GROUP BY dimension
