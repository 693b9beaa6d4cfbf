WITH households AS (
    SELECT hh_id, zipcode, month, avg([lusage1, lusage2, lusage3, lusage4, lusage5][month - 3]) AS in_2009,
           avg(lusage) FILTER (year = 2010) AS in_2010, avg(lusage) FILTER (year = 2011) AS in_2011
    FROM staged
    WHERE hh_id IS NOT NULL
    GROUP BY ALL
)
SELECT zipcode, month, count(*) AS n_households, avg(in_2009) AS avg_2009, avg(in_2010) AS avg_2010,
       avg(in_2011) AS avg_2011
FROM households
WHERE in_2009 + in_2010 + in_2011 IS NOT NULL
GROUP BY ALL
