WITH moments AS (
    SELECT
        carrier, airport,
        count(*)::INT AS months, max(t) AS last_t,
        sum(flights) AS w, sum(flights * t) AS wt, sum(flights * t * t) AS wtt,
        sum(100 * delayed) AS wy, sum(100 * delayed * t) AS wty
    FROM (SELECT *, (12 * year(date) + month(date))::HUGEINT AS t FROM route_months)
    WHERE flights > 0
    GROUP BY ALL
    HAVING count(*) >= 24
),
lines AS (
    SELECT
        *,
        (w * wty - wt * wy) / (w * wtt - wt * wt) AS per_month,
        wy / w + per_month * (last_t * w - wt) / w AS fit
    FROM moments
)
SELECT
    carrier, airport, months,
    if(abs(12 * per_month) < 0.000001, 0, 12 * per_month) AS points_per_year,
    if(abs(fit) < 0.000001, 0, fit) AS latest_fit
FROM lines
