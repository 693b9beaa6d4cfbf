SELECT hh_id, year, month, sum(copies)::BIGINT AS n, count(*) AS n_versions, count(DISTINCT lusage) AS n_readings,
       min(lusage) AS min_lusage, max(lusage) AS max_lusage
FROM (SELECT *, count(*) AS copies FROM staged WHERE hh_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL
HAVING n > 1
