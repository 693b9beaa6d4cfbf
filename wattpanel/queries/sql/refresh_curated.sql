WITH refilled AS (
    SELECT *, coalesce(lusage, median(lusage) OVER (PARTITION BY year, month, mozip),
                       median(lusage) OVER (PARTITION BY zipcode, month), median(lusage) OVER ()) AS usage
    FROM merged
)
SELECT period_date, zipcode, count(*) AS n, count(*) - count(lusage) AS imputed_n, avg(usage) AS avg_lusage
FROM refilled
WHERE hh_id IS NOT NULL
GROUP BY ALL
