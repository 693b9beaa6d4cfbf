WITH months AS (
    SELECT period_date, count(*) AS n, count(*) - count(lusage) AS imputed_n, avg(lusage) AS avg_known
    FROM staged
    WHERE hh_id IS NOT NULL
    GROUP BY ALL
)
SELECT 'baseline' AS run, period_date, n, imputed_n,
       CASE WHEN imputed_n > 0 THEN 'median_by_mozip_zipcode_month' END AS impute_strategy, avg_known
FROM months
UNION ALL
SELECT 'model', period_date, n, imputed_n, CASE WHEN imputed_n > 0 THEN 'ridge_linear_model' END, avg_known FROM months
