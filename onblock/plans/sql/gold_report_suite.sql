WITH totals AS (
    SELECT
        question, name, carrier, year, month,
        sum(fact.arr_del15)::DOUBLE AS delayed,
        sum(fact.arr_flights)::DOUBLE AS flights,
        sum(fact.arr_cancelled)::DOUBLE AS cancelled,
        sum(fact.arr_diverted)::DOUBLE AS diverted
    FROM (
        SELECT 'otp_by_carrier' AS question, carrier_name AS name, fact FROM named_facts fact
        UNION ALL BY NAME
        SELECT 'otp_by_airport' AS question, airport_name AS name, fact FROM named_facts fact
        UNION ALL BY NAME
        SELECT 'monthly_for_carrier' AS question, year, month, fact
        FROM named_facts fact
        WHERE carrier = 'AA'
        UNION ALL BY NAME
        SELECT
            'cancellations_by_carrier_year' AS question, carrier_name AS name, carrier, year, fact
        FROM named_facts fact
    )
    GROUP BY ALL
),
causes AS (
    SELECT
        year, arr_del15,
        [*COLUMNS('(carrier|weather|nas|security|late_aircraft)_delay')] AS m,
        [*COLUMNS('_ct$')]::DOUBLE[] AS n
    FROM facts
),
answers AS (
    SELECT
        question, name, carrier, year, month,
        if(
            carrier IS NULL,
            ['delayed_flights', 'total_flights', 'delay_percentage'],
            ['total_cancellations', 'total_diversions']
        ) AS measures,
        if(
            carrier IS NULL,
            [delayed, flights, 100 * delayed / nullif(flights, 0)],
            [cancelled, diverted]
        ) AS figures
    FROM totals
    UNION ALL BY NAME
    SELECT
        'delayed_pct' AS question,
        ['delayed_flight_percentage'] AS measures,
        [100 * sum(arr_del15) / nullif(sum(arr_flights), 0)] AS figures
    FROM facts
    UNION ALL BY NAME
    SELECT
        'avg_delay_per_delayed' AS question,
        ['avg_delay_per_delayed_flight'] AS measures,
        [avg(arr_delay) / avg(arr_del15)] AS figures
    FROM facts
    WHERE arr_del15 > 0
    UNION ALL BY NAME
    SELECT
        'delay_' || unit || '_by_cause' AS question,
        [
            cause || '_delay_' || unit
            FOR cause IN ['carrier', 'weather', 'nas', 'security', 'late_aircraft']
        ] AS measures,
        figures
    FROM (
        SELECT 'count' AS unit, [sum(n[1]), sum(n[2]), sum(n[3]), sum(n[4]), sum(n[5])] AS figures
        FROM causes
        UNION ALL
        SELECT 'minutes', [sum(m[1]), sum(m[2]), sum(m[3]), sum(m[4]), sum(m[5])] FROM causes
    )
    UNION ALL BY NAME
    SELECT
        'yearly_delay_trend_null_safe' AS question, year,
        ['total_delay_minutes', 'total_delayed_flights', 'average_delay_per_delayed_flight']
            AS measures,
        [
            sum(list_sum(m)) FILTER (list_count(m) = 5),
            sum(list_sum(n)) FILTER (list_count(n) = 5),
            round(
                (sum(m[1]) + sum(m[2]) + sum(m[3]) + sum(m[4]) + sum(m[5]))
                / nullif(sum(arr_del15), 0),
                2
            )
        ] AS figures
    FROM causes
    GROUP BY year
    HAVING year >= 2000
)
SELECT question, name, carrier, year, month, unnest(measures) AS measure, unnest(figures) AS value
FROM answers
