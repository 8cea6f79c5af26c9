SELECT
    file_name,
    count(field) AS accepted,
    count(line_no) - count(field) AS rejected,
    coalesce(sum(field['arr_flights']::INT), 0)::BIGINT AS total_flights
FROM headers
LEFT JOIN records USING (file_name)
LEFT JOIN accepted_records USING (file_name, line_no)
GROUP BY ALL
