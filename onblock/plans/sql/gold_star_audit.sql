WITH figures AS (
    SELECT
        *,
        {
            year: CASE WHEN year NOT BETWEEN 1000 AND 9999 THEN 0 ELSE coalesce(year, -1) END,
            month: CASE WHEN month NOT BETWEEN 1 AND 12 THEN 0 ELSE coalesce(month, -1) END
        } AS month_class
    FROM (
        SELECT true AS is_reported,
            * EXCLUDE (carrier_name, airport_name, date, on_time_flag, total_delay)
        FROM facts
        UNION ALL BY NAME
        SELECT false AS is_reported, * EXCLUDE (flight_id, carrier_id, airport_id)
        FROM prior_coded_facts
        SEMI JOIN prior_dim_carrier USING (carrier_id)
        SEMI JOIN prior_dim_airport USING (airport_id)
    )
),
reported AS (SELECT * EXCLUDE (is_reported) FROM figures WHERE is_reported),
loaded AS (
    SELECT * EXCLUDE (is_reported) FROM figures
    WHERE NOT is_reported AND month_class IN (SELECT month_class FROM reported)
),
dimension_findings (table_name, rule, violations) AS (
    SELECT 'dim_carrier', 'unique_carrier_id', count(*) - count(DISTINCT carrier_id)
    FROM prior_dim_carrier
    UNION ALL
    SELECT 'dim_carrier', 'unique_carrier', count(carrier) - count(DISTINCT carrier)
    FROM prior_dim_carrier
    UNION ALL
    SELECT 'dim_airport', 'unique_airport_id', count(*) - count(DISTINCT airport_id)
    FROM prior_dim_airport
    UNION ALL
    SELECT 'dim_airport', 'unique_airport', count(airport) - count(DISTINCT airport)
    FROM prior_dim_airport
),
fact_findings (rule, violations) AS (
    SELECT 'unique_flight_id', count(*) - count(DISTINCT flight_id) FROM prior_fact
    UNION ALL
    SELECT 'known_carrier_id', count(*)
    FROM prior_fact ANTI JOIN prior_dim_carrier USING (carrier_id)
    UNION ALL
    SELECT 'known_airport_id', count(*)
    FROM prior_fact ANTI JOIN prior_dim_airport USING (airport_id)
    UNION ALL
    SELECT 'no_row_missing', count(*) FROM (FROM reported EXCEPT ALL FROM loaded)
    UNION ALL
    SELECT 'no_row_extra', count(*) FROM (FROM loaded EXCEPT ALL FROM reported)
)
SELECT *, violations = 0 AS passed
FROM (FROM dimension_findings UNION ALL SELECT 'fact_flight_performance', * FROM fact_findings)
