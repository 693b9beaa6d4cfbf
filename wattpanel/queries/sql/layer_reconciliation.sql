WITH fates AS (
    SELECT CASE WHEN year IS NULL OR year NOT BETWEEN 2010 AND 2011 THEN 1
                WHEN month IS NULL OR month NOT BETWEEN 4 AND 8 THEN 2
                WHEN zipcode IS NULL THEN 3 WHEN mozip IS NULL THEN 4 WHEN hh_id IS NULL THEN 5 ELSE 6 END AS reached
    FROM raw_usage
)
SELECT fate, step, (SELECT count(*) FROM fates WHERE reached = step) AS n,
       (SELECT count(*) FROM fates WHERE reached > step) AS n_left
FROM (VALUES ('bad_year', 1), ('bad_month', 2), ('no_zipcode', 3), ('no_mozip', 4), ('no_hh_id', 5), ('curated', 6))
    AS steps(fate, step)
