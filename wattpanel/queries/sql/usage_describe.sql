WITH numbers AS (SELECT COLUMNS('lusage.*|size_sqft')::DOUBLE FROM staged),
counts AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM numbers) ON COLUMNS(*) INTO NAME column_name VALUE n),
cells AS (UNPIVOT numbers ON COLUMNS(*) INTO NAME column_name VALUE cell)
SELECT column_name, n, avg(cell) AS mean, stddev_samp(cell) AS std, min(cell) AS min, quantile_cont(cell, 0.25) AS p25,
       quantile_cont(cell, 0.5) AS p50, quantile_cont(cell, 0.75) AS p75, max(cell) AS max
FROM counts LEFT JOIN cells USING (column_name)
GROUP BY ALL
