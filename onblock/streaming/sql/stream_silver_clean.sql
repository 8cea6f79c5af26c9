SELECT
    * REPLACE (
        upper(trim(carrier, ' ')) AS carrier,
        upper(trim(carrier_name, ' ')) AS carrier_name,
        upper(trim(airport_name, ' ')) AS airport_name
    ),
    CASE
        WHEN year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12 THEN make_date(year, month, 1)
    END AS date
FROM (
    SELECT DISTINCT * EXCLUDE (delivery_id, filed_at, received_at, withdrawn)
    FROM report_feed
    WHERE NOT withdrawn AND arr_flights >= 0 AND arr_delay >= 0
)
