SELECT avg(arr_delay) / avg(arr_del15) AS avg_delay_per_delayed_flight
FROM facts
WHERE arr_del15 > 0
