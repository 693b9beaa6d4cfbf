SELECT year, month, history_column, count(lusage + past) AS n_pairs, nullif(corr(lusage, past), 'nan'::DOUBLE) AS corr
FROM staged UNPIVOT INCLUDE NULLS (past FOR history_column IN (lusage1, lusage2, lusage3, lusage4, lusage5, lusage6))
GROUP BY ALL
