SELECT
    year, month, carrier, airport,
    list_sum([*COLUMNS('_ct$')])::BIGINT AS cause_flights,
    arr_delay
FROM (SELECT DISTINCT * FROM raw_dataset WHERE COLUMNS('_ct$') >= 0)
WHERE arr_delay IS NULL OR (year >= 2005 AND arr_delay >= 0)
