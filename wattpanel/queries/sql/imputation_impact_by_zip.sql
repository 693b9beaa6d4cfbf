SELECT zipcode, count(*) AS n, count(*) FILTER (was_imputed) AS imputed_n,
       avg(lusage) FILTER (NOT was_imputed) AS avg_before, median(lusage) FILTER (NOT was_imputed) AS median_before,
       stddev_samp(lusage) FILTER (NOT was_imputed) AS std_before,
       avg(lusage) AS avg_after, median(lusage) AS median_after, stddev_samp(lusage) AS std_after
FROM filled
GROUP BY zipcode
