WITH traits AS (
    SELECT lusage, coalesce(owner::VARCHAR, 'unknown') AS owner, coalesce(children::VARCHAR, 'unknown') AS children,
           persons, income_band, (list_count([*COLUMNS('lusage[1-6]')]) > 0)::VARCHAR AS has_history
    FROM segmented
),
levels AS (
    SELECT trait, level, count(*) AS n, count(*) - count(lusage) AS miss_lusage,
           (SELECT count(*) FROM staged) - n AS other_n,
           (SELECT count(*) - count(lusage) FROM staged) - miss_lusage AS other_missing,
           (SELECT avg((lusage IS NULL)::INT) FROM staged) AS pooled
    FROM (UNPIVOT traits ON COLUMNS(* EXCLUDE (lusage)) INTO NAME trait VALUE level)
    GROUP BY trait, level
)
SELECT trait, level, n, miss_lusage, miss_lusage / n AS miss_share,
       (miss_share - other_missing / nullif(other_n, 0))
           / nullif(sqrt(pooled * (1 - pooled) * (1 / n + 1 / nullif(other_n, 0))), 0) AS z_score
FROM levels
