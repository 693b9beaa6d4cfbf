SELECT hh_id, year, month, zipcode, mozip,
       coalesce(COLUMNS('lusage.*'), median(COLUMNS('lusage.*')) OVER (PARTITION BY year, month, mozip),
                median(COLUMNS('lusage.*')) OVER (PARTITION BY zipcode, month),
                median(COLUMNS('lusage.*')) OVER ()) AS '\0',
       [concat('lusage', nullif(k, 0)) FOR k IN range(7) IF cells[k + 1] IS NULL] AS imputed_columns,
       list_count(cells) < 7 AS was_imputed
FROM (SELECT *, [*COLUMNS('lusage.*')] AS cells FROM staged)
