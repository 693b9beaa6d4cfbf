SELECT * EXCLUDE (sizes, incomes), [rule FOR rule IN [
    CASE WHEN hh_id || year || month || zipcode || mozip IS NULL THEN 'missing_key' END,
    CASE WHEN year NOT BETWEEN 2010 AND 2011 THEN 'bad_year' END,
    CASE WHEN month NOT BETWEEN 4 AND 8 THEN 'bad_month' END,
    CASE WHEN sizes > 1 THEN 'bad_hhsize' END,
    CASE WHEN incomes > 1 THEN 'bad_income' END
] IF rule IS NOT NULL] AS failed
FROM (
    SELECT *, list_sum([*COLUMNS('hhsize.*')]::INT[]) AS sizes, list_sum([*COLUMNS('income.*')]::INT[]) AS incomes
    FROM raw_usage
)
WHERE len(failed) > 0
