WITH training AS (SELECT * EXCLUDE (hh_id, year, lusage, period_date) FROM staged WHERE lusage IS NOT NULL),
features AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM training) ON COLUMNS(*) INTO NAME feature VALUE known),
cells AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM training) ON COLUMNS(*) INTO NAME feature VALUE cell),
medians AS (SELECT feature, median(try_cast(cell AS DOUBLE)) AS middle FROM cells GROUP BY feature),
modes AS (
    SELECT feature, first(cell ORDER BY n DESC, cell) AS commonest
    FROM (SELECT feature, cell, count(*) AS n FROM cells GROUP BY ALL)
    GROUP BY feature
)
SELECT feature, CASE WHEN feature SIMILAR TO 'month|size_sqft|lusage.' THEN 'numeric' ELSE 'categorical' END AS kind,
       CASE WHEN kind = 'numeric' THEN middle END AS fill_number,
       CASE WHEN kind = 'categorical' THEN commonest END AS fill_text, (SELECT count(*) FROM training) - known AS n_null
FROM features LEFT JOIN medians USING (feature) LEFT JOIN modes USING (feature)
