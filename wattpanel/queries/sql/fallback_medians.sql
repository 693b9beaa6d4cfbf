SELECT *, coalesce(median, global_median) AS fallback
FROM (
    SELECT zipcode, month, n2 AS n_known, median2 AS median, (SELECT median3 FROM overall) AS global_median
    FROM by_zipcode
)
