SELECT month, count(*) AS n, count(*) FILTER (was_imputed) AS imputed_n, avg(was_imputed::INT) AS imputed_share
FROM curated
GROUP BY ALL
ORDER BY ALL
