WITH versions AS (
    SELECT * EXCLUDE (period_date), NULL::BIGINT AS delivery_id, 0 AS version FROM staged
    UNION ALL BY NAME
    SELECT * EXCLUDE (period_date, sent_at), sent_at AS valid_from,
           row_number() OVER (PARTITION BY hh_id, year, month ORDER BY sent_at, delivery_id) AS version
    FROM staged_deliveries
)
SELECT own.*, later.valid_from AS valid_to, later.valid_from IS NULL AS is_current
FROM versions own
LEFT JOIN versions later
    ON later.hh_id = own.hh_id AND later.year = own.year AND later.month = own.month AND later.version = own.version + 1
WHERE own.hh_id IS NOT NULL
