SELECT bill.* EXCLUDE (sent_at) REPLACE (coalesce(lusage, median1, median2, (SELECT median3 FROM overall)) AS lusage),
       bill.lusage IS NULL AS was_imputed,
       CASE WHEN bill.lusage IS NULL THEN 'median_by_mozip_zipcode_month' END AS impute_strategy
FROM staged_deliveries AS bill
    LEFT JOIN by_location USING (year, month, mozip) LEFT JOIN by_zipcode USING (zipcode, month)
