WITH readings AS (
    SELECT hh_id, year, month, first(lusage ORDER BY sent_at DESC, delivery_id DESC) AS actual
    FROM staged_deliveries
    WHERE lusage IS NOT NULL
    GROUP BY ALL
)
SELECT period_date, count(*) AS n_filled, count(actual) AS n_matched,
       avg(lusage) FILTER (actual IS NOT NULL) AS avg_fill, avg(actual) AS avg_actual, avg(abs(lusage - actual)) AS mae
FROM filled LEFT JOIN readings USING (hh_id, year, month)
WHERE was_imputed
GROUP BY period_date
