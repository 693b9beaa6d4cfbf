SELECT hh_id, year, month, zipcode, mozip, lusage,
       coalesce(list_avg([*COLUMNS('lusage[1-6]')]), median1) AS expected, lusage - ln(1000) AS corrected
FROM staged JOIN by_location USING (year, month, mozip)
WHERE abs(corrected - expected) < abs(lusage - expected)
