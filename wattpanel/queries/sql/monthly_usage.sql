SELECT month, avg(lusage) AS avg_lusage, count(*) AS n FROM curated GROUP BY ALL ORDER BY ALL
