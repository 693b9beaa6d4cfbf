WITH counts AS (
    SELECT count(*) AS n_rows, n_rows - count(lusage) AS miss_lusage, n_rows - count(size_sqft) AS miss_size,
           n_rows - count(children) AS miss_children
    FROM staged
),
binned AS (
    SELECT CASE WHEN lo = hi THEN 1 ELSE least(50, floor((lusage - lo) / (hi - lo) * 50) + 1) END::INT AS found
    FROM (SELECT lusage, min(lusage) OVER () AS lo, max(lusage) OVER () AS hi FROM staged WHERE lusage IS NOT NULL)
),
bins AS (SELECT unnest(generate_series(1, max(found))) AS bin FROM binned)
SELECT 'counts' AS section, item, value::DOUBLE AS value FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME item VALUE value)
UNION ALL
SELECT 'histogram', bin::VARCHAR, count(found) FROM bins LEFT JOIN binned ON found = bin GROUP BY bin
UNION ALL
SELECT 'month_avg', month::VARCHAR, avg(lusage) FROM staged GROUP BY month
