SELECT raw.*, NULL::BIGINT AS delivery_id
FROM raw_dataset raw
ANTI JOIN current_versions latest
    ON latest.year = raw.year AND latest.month = raw.month AND latest.airport = raw.airport
    AND latest.carrier = upper(trim(raw.carrier, ' '))
UNION ALL BY NAME
SELECT DISTINCT * EXCLUDE (filed_at, received_at, withdrawn)
FROM report_feed
WHERE NOT withdrawn AND delivery_id IN (SELECT delivery_id FROM current_versions)
