SELECT dimension, code, row_number() OVER (PARTITION BY dimension ORDER BY code) AS member_id, name
FROM code_names
