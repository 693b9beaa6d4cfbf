WITH months AS (
    SELECT hh_id, period_date, year * 5 + month AS position, count(lusage) AS readings
    FROM staged
    WHERE hh_id IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT *, coalesce(position - lag(position) OVER (PARTITION BY hh_id ORDER BY position) - 1, 0) AS skipped
    FROM months
)
SELECT hh_id, min(period_date) AS first_period, max(period_date) AS last_period, count(*)::INT AS n_months,
       (count(*) FILTER (readings = 0))::INT AS n_unread, sum(skipped)::INT AS n_absent,
       max(skipped)::INT AS longest_gap
FROM steps
GROUP BY hh_id
