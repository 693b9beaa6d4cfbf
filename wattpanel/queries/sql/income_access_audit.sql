WITH principals AS (SELECT grantee FROM policy_grantees WHERE grantee IS NOT NULL UNION SELECT grantee FROM tag_grants),
rights AS (
    SELECT grantee, band, 'income' || band AS column_name, policy_tag,
           policy_tag IS NULL OR (grantee, policy_tag) IN (SELECT (grantee, policy_tag) FROM tag_grants) AS readable
    FROM (SELECT grantee, unnest(range(2, 10)) AS band FROM principals)
        LEFT JOIN column_tags ON tagged_column = 'income' || band
),
seen AS (
    SELECT grantee, hh_id, [*COLUMNS('income.*')] AS incomes
    FROM scopes JOIN staged USING (zipcode)
    WHERE hh_id IS NOT NULL
)
SELECT grantee, column_name, policy_tag, readable, count(hh_id) AS n_visible,
       count(DISTINCT hh_id) FILTER (readable AND incomes[band - 1] IS NOT NULL) AS n_households_exposed
FROM rights LEFT JOIN seen USING (grantee)
GROUP BY ALL
