SELECT hh_id, year, month, zipcode, mozip, coalesce(median1, median2, (SELECT median3 FROM overall)) AS fill,
       CASE WHEN n1 > 0 THEN 1 WHEN n2 > 0 THEN 2 ELSE 3 END AS impute_level,
       CASE WHEN n1 > 0 THEN n1 WHEN n2 > 0 THEN n2 ELSE (SELECT n3 FROM overall) END AS n_donors
FROM staged JOIN by_location USING (year, month, mozip) JOIN by_zipcode USING (zipcode, month)
WHERE lusage IS NULL
