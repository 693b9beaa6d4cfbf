WITH hidden AS (
    SELECT tagged_column FROM column_tags
    WHERE policy_tag NOT IN (SELECT policy_tag FROM tag_grants WHERE grantee = 'group:analysts')
),
visible AS (
    SELECT *, (SELECT coalesce(list(tagged_column), []) FROM hidden) AS masked
    FROM curated
    WHERE zipcode IN (SELECT zipcode FROM scopes WHERE grantee = 'group:analysts')
)
SELECT CASE WHEN NOT list_contains(masked, alias(COLUMNS(* EXCLUDE (masked)))) THEN COLUMNS(* EXCLUDE (masked)) END
FROM visible
