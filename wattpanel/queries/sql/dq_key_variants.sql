WITH spellings AS (
    SELECT column_name, spelling, count(*) AS n
    FROM (UNPIVOT (SELECT hh_id, zipcode FROM staged) ON hh_id, zipcode INTO NAME column_name VALUE spelling)
    GROUP BY ALL
)
SELECT *, first(spelling) OVER same_key AS main_spelling, first(n) OVER same_key AS main_n
FROM spellings
WINDOW same_key AS (
    PARTITION BY column_name, lower(regexp_replace(spelling, '^[ \t\r\n\xA0]+|[ \t\r\n\xA0]+$', '', 'g'))
    ORDER BY n DESC, regexp_matches(spelling, '^[ \t\r\n\xA0]|[ \t\r\n\xA0]$'), spelling <> upper(spelling), spelling
)
QUALIFY spelling <> main_spelling
