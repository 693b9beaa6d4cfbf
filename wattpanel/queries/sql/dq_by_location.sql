SELECT zipcode, period_date, count(*) AS n, n - count(lusage) AS miss_lusage, n - count(children) AS miss_children,
       n - count(size_sqft) AS miss_size,
       count(*) FILTER (sizes > 1) AS bad_hhsize, count(*) FILTER (incomes > 1) AS bad_income,
       min(lusage) AS min_lusage, max(lusage) AS max_lusage, avg(lusage) AS avg_lusage, count(lusage) = 0 AS outage
FROM (
    SELECT *, list_sum([*COLUMNS('hhsize.*')]::INT[]) AS sizes, list_sum([*COLUMNS('income.*')]::INT[]) AS incomes
    FROM staged
)
GROUP BY zipcode, period_date
