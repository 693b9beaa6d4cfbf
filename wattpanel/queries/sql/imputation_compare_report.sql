WITH readings AS (
    SELECT 'pre' AS stage, lusage, false AS was_imputed FROM staged WHERE lusage IS NOT NULL
    UNION ALL
    SELECT 'post', lusage, was_imputed FROM curated WHERE lusage IS NOT NULL
),
ranges AS (SELECT stage, min(lusage) AS lo, max(lusage) AS hi FROM readings GROUP BY stage),
bins AS (SELECT *, unnest(generate_series(1, CASE WHEN lo = hi THEN 1 ELSE 50 END))::INT AS bin FROM ranges),
binned AS (
    SELECT stage, was_imputed,
           CASE WHEN lo = hi THEN 1 ELSE least(50, floor((lusage - lo) / (hi - lo) * 50) + 1) END::INT AS bin
    FROM readings JOIN ranges USING (stage)
)
SELECT stage, bin, lo + (bin - 1) * (hi - lo) / 50 AS lower_edge, lo + bin * (hi - lo) / 50 AS upper_edge,
       count(was_imputed) AS n, count(*) FILTER (was_imputed) AS imputed_n
FROM bins LEFT JOIN binned USING (stage, bin)
GROUP BY ALL
