SELECT hh_id, year, month, zipcode, mozip, lusage, q1, q3, CASE WHEN lusage < q1 THEN 'low' ELSE 'high' END AS side
FROM staged JOIN (
    SELECT year, month, mozip, quantile_cont(lusage, 0.25) AS q1, quantile_cont(lusage, 0.75) AS q3
    FROM staged
    GROUP BY ALL
) USING (year, month, mozip)
WHERE greatest(q1 - lusage, lusage - q3) - 1.5 * (q3 - q1) > 1e-9
