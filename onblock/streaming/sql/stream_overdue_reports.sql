WITH receipts AS (
    SELECT
        carrier, airport, make_date(year, month, 1) AS date, min(received_at) AS first_received_at
    FROM keyed_deliveries
    WHERE NOT withdrawn AND year BETWEEN 1000 AND 9998 AND month BETWEEN 1 AND 12
    GROUP BY ALL
),
expected AS (
    SELECT
        carrier, airport,
        (receipts.date + INTERVAL 1 MONTH)::DATE AS date,
        (receipts.date + INTERVAL 3 MONTH)::DATE AS deadline
    FROM receipts
    WHERE epoch_us(first_received_at) < epoch_us(deadline)
)
SELECT *
FROM expected LEFT JOIN receipts USING (carrier, airport, date)
WHERE epoch_us(deadline) <= (SELECT epoch_us(max(received_at)) FROM report_feed)
    AND (epoch_us(first_received_at) < epoch_us(deadline)) IS NOT TRUE
