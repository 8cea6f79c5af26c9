SELECT
    dimension, member_id, code,
    stored.name AS old_name,
    coalesce(listed.name, stored.name) AS name,
    listed.name IS NOT NULL AND listed.name IS DISTINCT FROM stored.name AS changed
FROM prior_members stored LEFT JOIN standard_names listed USING (dimension, code)
