SELECT mozip, (sum(bills) OVER same_key)::BIGINT AS n, count(*) OVER same_key AS n_places,
       zipcode AS main_zipcode, year AS main_year, month AS main_month, n - bills AS n_off
FROM (SELECT mozip, zipcode, year, month, count(*) AS bills FROM staged GROUP BY ALL)
WINDOW same_key AS (PARTITION BY mozip)
QUALIFY n_places > 1 AND row_number() OVER (PARTITION BY mozip ORDER BY bills DESC, zipcode, year, month) = 1
