SELECT sent_date, count(*) AS n, n - count(usage) AS miss_lusage, n - count(children) AS miss_children,
       n - count(size_sqft) AS miss_size,
       count(*) FILTER (month NOT BETWEEN 4 AND 8) AS bad_month,
       count(*) FILTER (year NOT BETWEEN 2010 AND 2011) AS bad_year,
       count(*) FILTER (sizes > 1) AS bad_hhsize, count(*) FILTER (incomes > 1) AS bad_income,
       min(usage) AS min_lusage, max(usage) AS max_lusage, avg(usage) AS avg_lusage
FROM (
    SELECT DISTINCT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_date,
           CASE WHEN isfinite(lusage) THEN lusage END AS usage,
           list_sum([*COLUMNS('hhsize.*')]::INT[]) AS sizes, list_sum([*COLUMNS('income.*')]::INT[]) AS incomes
    FROM usage_feed
)
GROUP BY sent_date
