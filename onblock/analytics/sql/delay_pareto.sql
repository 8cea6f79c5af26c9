SELECT
    *,
    row_number() OVER so_far AS place,
    sum(delayed_flights) OVER so_far / sum(delayed_flights) OVER () AS cumulative_share,
    sum(delayed_flights) OVER so_far - delayed_flights < 0.8 * sum(delayed_flights) OVER ()
        AS in_top_80
FROM (SELECT carrier, airport, sum(arr_del15)::BIGINT AS delayed_flights FROM facts GROUP BY ALL)
WHERE delayed_flights > 0
WINDOW so_far AS (ORDER BY delayed_flights DESC, carrier, airport)
