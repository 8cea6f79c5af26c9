SELECT 100 * sum(arr_del15) / nullif(sum(arr_flights), 0) AS delayed_flight_percentage FROM facts
