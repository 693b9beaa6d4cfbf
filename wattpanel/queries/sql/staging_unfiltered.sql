SELECT *, CASE WHEN year BETWEEN 1000 AND 9999 THEN try(make_date(year, month, 1)) END AS period_date FROM raw_usage
