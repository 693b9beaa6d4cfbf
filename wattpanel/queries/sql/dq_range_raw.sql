SELECT check_name, value, count(*) AS n, (sum(count(*)) OVER (PARTITION BY check_name))::BIGINT AS check_total
FROM (
    SELECT 'bad_month' AS check_name, month AS value FROM raw_usage WHERE month NOT BETWEEN 4 AND 8
    UNION ALL
    SELECT 'bad_year', year FROM raw_usage WHERE year NOT BETWEEN 2010 AND 2011
)
GROUP BY check_name, value
