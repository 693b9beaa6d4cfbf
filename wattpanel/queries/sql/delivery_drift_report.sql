WITH bills AS (
    SELECT * EXCLUDE (hh_id, year, month), true AS is_stored FROM staged
    UNION ALL BY NAME
    SELECT * EXCLUDE (hh_id, year, month, delivery_id, sent_at), false AS is_stored FROM staged_deliveries
),
cells AS (
    FROM (SELECT period_date, is_stored, COLUMNS(* EXCLUDE (period_date, is_stored))::VARCHAR FROM bills)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (period_date, is_stored))))
),
counts AS (
    SELECT period_date, column_name, cell,
           count(*) FILTER (is_stored) AS kept, count(*) FILTER (NOT is_stored) AS sent
    FROM cells GROUP BY ALL
),
shares AS (
    SELECT *, kept / nullif(sum(kept) OVER side, 0) - sent / nullif(sum(sent) OVER side, 0) AS excess
    FROM counts WHERE cell IS NOT NULL
    WINDOW side AS (PARTITION BY period_date, column_name)
),
distances AS (
    SELECT period_date, column_name,
           if(regexp_matches(column_name, 'lusage|size_sqft'), max(abs(running)), sum(abs(excess)) / 2) AS distance
    FROM (
        SELECT *, sum(excess) OVER (PARTITION BY period_date, column_name ORDER BY try_cast(cell AS DOUBLE)) AS running
        FROM shares
    )
    GROUP BY period_date, column_name
)
SELECT period_date, column_name, sum(kept)::BIGINT AS n_stored, sum(sent)::BIGINT AS n_delivered,
       sum(if(cell IS NULL, kept, 0))::BIGINT AS miss_stored, sum(if(cell IS NULL, sent, 0))::BIGINT AS miss_delivered,
       distance
FROM counts LEFT JOIN distances USING (period_date, column_name)
GROUP BY ALL
HAVING sum(sent) > 0
