SELECT
    carrier, airport,
    (date + INTERVAL 1 MONTH)::DATE AS gap_start,
    (lead(date) OVER (PARTITION BY carrier, airport ORDER BY date) - INTERVAL 1 MONTH)::DATE
        AS gap_end,
    date_diff('month', date, gap_end)::INT AS months,
    flights AS flights_before
FROM route_months
QUALIFY months > 0
