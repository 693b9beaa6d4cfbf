WITH billed AS (
    SELECT hh_id, period_date, min(zipcode) AS zipcode, count(*) AS n_bills, avg(DISTINCT lusage) AS reading
    FROM staged WHERE hh_id IS NOT NULL GROUP BY ALL
),
calendar AS (SELECT make_date(y, m, 1) AS period_date FROM range(2010, 2012) years(y), range(4, 9) months(m)),
spans AS (SELECT hh_id, min(period_date) AS earliest, max(period_date) AS latest FROM billed GROUP BY ALL),
panel AS (
    SELECT hh_id, period_date,
           last_value(zipcode IGNORE NULLS) OVER (PARTITION BY hh_id ORDER BY period_date) AS zipcode,
           coalesce(n_bills, 0) AS n_bills, reading
    FROM spans JOIN calendar ON period_date BETWEEN earliest AND latest LEFT JOIN billed USING (hh_id, period_date)
)
SELECT * EXCLUDE (reading),
       CASE WHEN n_bills = 0 THEN 'absent' WHEN reading IS NULL THEN 'unread' ELSE 'read' END AS source,
       coalesce(reading, median(reading) OVER (PARTITION BY zipcode, period_date),
                median(reading) OVER (PARTITION BY zipcode, month(period_date)), median(reading) OVER ()) AS lusage
FROM panel
