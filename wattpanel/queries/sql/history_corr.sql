SELECT nullif(corr(lusage, COLUMNS('lusage([123])')), 'nan'::DOUBLE) AS 'corr_l\1' FROM curated
