WITH raw_cells AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_usage) ON COLUMNS(*) INTO NAME column_name VALUE cell),
staged_cells AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM staged) ON COLUMNS(*) INTO NAME column_name VALUE known)
SELECT column_name, (SELECT count(*) FROM raw_usage) AS raw_n,
       (SELECT count(*) FROM raw_usage) - count(cell) AS raw_null,
       count(*) FILTER (column_name LIKE 'lusage%' AND NOT isfinite(try_cast(cell AS DOUBLE))) AS raw_nonfinite,
       count(*) FILTER (cell = '') AS raw_empty, (SELECT count(*) FROM staged) AS staged_n,
       (SELECT count(*) FROM staged) - known AS staged_missing,
       1 - known / (SELECT nullif(count(*), 0) FROM staged) AS staged_share
FROM staged_cells LEFT JOIN raw_cells USING (column_name)
WHERE column_name <> 'period_date'
GROUP BY column_name, known
