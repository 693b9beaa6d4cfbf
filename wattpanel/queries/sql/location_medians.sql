SELECT year, month, mozip, count(lusage) AS n_known, count(*) - count(lusage) AS n_missing, median(lusage) AS median
FROM staged
GROUP BY ALL
