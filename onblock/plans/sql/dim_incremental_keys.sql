SELECT *, false AS is_new FROM prior_members
UNION ALL
SELECT
    dimension,
    coalesce(last_id, 0) + row_number() OVER (PARTITION BY dimension ORDER BY code),
    code, name, true
FROM code_names
ANTI JOIN prior_members USING (dimension, code)
LEFT JOIN (SELECT dimension, max(member_id) AS last_id FROM prior_members GROUP BY ALL)
    USING (dimension)
