WITH traits AS (
    SELECT hh_id, COLUMNS(* EXCLUDE (hh_id, year, month, mozip, lusage, period_date))::VARCHAR
    FROM staged
    WHERE hh_id IS NOT NULL
)
SELECT hh_id, column_name, count(DISTINCT cell) AS n_values, count(cell) AS n_known
FROM (UNPIVOT traits ON COLUMNS(* EXCLUDE (hh_id)) INTO NAME column_name VALUE cell)
GROUP BY ALL
HAVING n_values > 1
