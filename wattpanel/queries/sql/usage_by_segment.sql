SELECT persons, income_band, count(*) AS n, count(DISTINCT hh_id) AS n_households,
       count(*) - count(lusage) AS miss_lusage, avg(lusage) AS avg_lusage, median(lusage) AS median_lusage
FROM segmented
GROUP BY ALL
