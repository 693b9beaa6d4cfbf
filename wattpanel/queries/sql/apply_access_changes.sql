WITH phases AS (SELECT phase::INT AS phase FROM range(1, 4) numbers(phase)),
readers AS (SELECT DISTINCT phase, grantee FROM phases, policy_grantees WHERE grantee IS NOT NULL),
listed AS (
    SELECT phase, unnest(grantees) AS grantee, zipcodes
    FROM phases, row_policies WHERE phase < 3 OR policy_name <> 'analyst_core'
),
tags AS (
    SELECT phase, tagged_column, policy_tag FROM phases, column_tags WHERE phase < 3 OR tagged_column <> 'size_sqft'
    UNION ALL SELECT 3, 'size_sqft', 'income_band'
),
held AS (
    SELECT phase, policy_tag, grantee FROM phases, tag_grants WHERE phase = 1 OR grantee <> 'group:auditors'
    UNION ALL SELECT phase, 'income_band', 'group:analysts' FROM phases WHERE phase > 1
),
hidden AS (
    SELECT phase, grantee, list(tagged_column) AS masked
    FROM readers JOIN tags USING (phase) ANTI JOIN held USING (phase, policy_tag, grantee) GROUP BY ALL
),
seen AS (
    SELECT phase, grantee, hh_id, size_sqft, [*COLUMNS('income.*')] AS incomes, coalesce(masked, []) AS blanked
    FROM (SELECT DISTINCT phase, grantee, unnest(zipcodes) AS zipcode FROM listed)
    JOIN curated USING (zipcode) LEFT JOIN hidden USING (phase, grantee)
)
SELECT phase, grantee, count(hh_id) AS n,
       count(*) FILTER (
           len([k FOR k IN range(2, 10) IF incomes[k - 1] NOTNULL AND NOT list_contains(blanked, 'income' || k)]) > 0
       ) AS n_income,
       count(size_sqft) FILTER (NOT list_contains(blanked, 'size_sqft')) AS n_size
FROM readers LEFT JOIN seen USING (phase, grantee)
GROUP BY ALL
