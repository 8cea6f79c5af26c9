SELECT
    make_timestamp(epoch_us(filed_at))::DATE AS filed_on,
    upper(trim(carrier, ' ')) AS carrier,
    count(*) AS deliveries,
    count(*) FILTER (withdrawn) AS withdrawals,
    count(*) FILTER (NOT withdrawn AND (arr_flights >= 0 AND arr_delay >= 0) IS NOT TRUE)
        AS unusable,
    count(*) FILTER (lag_micros > 86400000000) AS late,
    floor(max(lag_micros) / 1000000)::BIGINT AS max_lag_seconds
FROM (
    SELECT DISTINCT *, epoch_us(received_at) - epoch_us(filed_at) AS lag_micros FROM report_feed
)
GROUP BY ALL
