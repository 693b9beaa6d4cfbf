WITH uploads AS (
    SELECT *, coalesce(lusage, median(lusage) OVER (PARTITION BY year, month, mozip),
                       median(lusage) OVER (PARTITION BY zipcode, month), median(lusage) OVER ()) AS usage
    FROM staged_uploads
)
SELECT period_date, count(*) AS staged_n, count(hh_id) AS curated_n, count(hh_id) FILTER (lusage IS NULL) AS imputed_n,
       avg(usage) FILTER (hh_id IS NOT NULL) AS avg_lusage
FROM uploads
GROUP BY ALL
