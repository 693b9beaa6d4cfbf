SELECT period_date, count(*) AS n, count(*) - count(lusage) AS miss_lusage, avg(lusage) AS avg_lusage,
       max(lusage) AS max_lusage
FROM current_bills
GROUP BY period_date
