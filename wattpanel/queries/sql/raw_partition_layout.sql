SELECT CASE WHEN year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12 THEN printf('%d-%02d', year, month)
            ELSE 'undated' END AS period,
       count(*) AS n, count(DISTINCT zipcode) AS n_zipcodes, min(zipcode) AS min_zipcode, max(zipcode) AS max_zipcode
FROM raw_usage
GROUP BY ALL
