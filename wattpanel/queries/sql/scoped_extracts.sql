SELECT grantee, count(hh_id) AS n, count(DISTINCT zipcode) AS n_zipcodes, count(*) FILTER (was_imputed) AS imputed_n,
       avg(lusage) AS avg_lusage
FROM (SELECT DISTINCT grantee FROM policy_grantees WHERE grantee IS NOT NULL)
    LEFT JOIN (SELECT * FROM scopes JOIN curated USING (zipcode)) USING (grantee)
GROUP BY grantee
