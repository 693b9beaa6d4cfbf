WITH others AS (
    SELECT month, lusage,
           median(lusage) OVER (PARTITION BY year, month, mozip
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS median1,
           median(lusage) OVER (PARTITION BY zipcode, month
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS median2,
           median(lusage) OVER (ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS median3
    FROM staged
    WHERE lusage IS NOT NULL
)
SELECT month, CASE WHEN median1 IS NOT NULL THEN 1 WHEN median2 IS NOT NULL THEN 2 ELSE 3 END AS impute_level,
       count(*) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM (SELECT *, lusage - coalesce(median1, median2, median3) AS miss FROM others)
WHERE miss IS NOT NULL
GROUP BY ALL
