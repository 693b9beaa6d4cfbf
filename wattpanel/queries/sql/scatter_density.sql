WITH points AS (
    SELECT lusage1 AS x, min(lusage1) OVER () AS x_lo, max(lusage1) OVER () - x_lo AS x_span,
           lusage AS y, min(lusage) OVER () AS y_lo, max(lusage) OVER () - y_lo AS y_span
    FROM staged
    WHERE lusage + lusage1 IS NOT NULL
),
binned AS (
    SELECT *, CASE WHEN x_span = 0 THEN 1 ELSE least(50, floor((x - x_lo) / x_span * 50) + 1) END::INT AS x_bin,
           CASE WHEN y_span = 0 THEN 1 ELSE least(50, floor((y - y_lo) / y_span * 50) + 1) END::INT AS y_bin
    FROM points
)
SELECT x_bin, y_bin, count(*) AS n, x_lo + (x_bin - 0.5) * x_span / 50 AS x_center,
       y_lo + (y_bin - 0.5) * y_span / 50 AS y_center
FROM binned
GROUP BY ALL
