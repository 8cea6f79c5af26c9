SELECT
    carrier, carrier_name, year,
    sum(arr_cancelled)::BIGINT AS total_cancellations,
    sum(arr_diverted)::BIGINT AS total_diversions
FROM named_facts
GROUP BY ALL
