WITH known AS (
    SELECT *
    FROM keyed_deliveries
    JOIN (
        SELECT DISTINCT last_day(make_timestamp(epoch_us(received_at))) AS as_of FROM report_feed
    ) ON make_timestamp(epoch_us(received_at))::DATE <= as_of
    QUALIFY 1 = row_number() OVER (
        PARTITION BY as_of, year, month, carrier, airport ORDER BY filed_at DESC, delivery_id DESC
    )
)
SELECT
    as_of, year, month,
    count(*) AS reports,
    sum(arr_flights)::BIGINT AS total_flights,
    coalesce(sum(arr_del15), 0)::BIGINT AS delayed_flights,
    100 * delayed_flights / nullif(total_flights, 0) AS delay_percentage
FROM known
WHERE live
GROUP BY as_of, year, month
