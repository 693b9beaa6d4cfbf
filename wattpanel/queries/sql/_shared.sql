WITH
-- Records and cells of the uploaded files. A record is a run of quoted stretches and other characters
-- up to a line end, and record 0 is the header.
csv_lines AS (
    SELECT file_id, regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM usage_files
),
csv_cells AS (
    SELECT file_id, record_no,
           [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)] AS cells
    FROM (SELECT file_id, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record FROM csv_lines)
),
bill_columns AS (
    SELECT ['hh_id', 'year', 'month', 'zipcode', 'mozip', 'lusage'] || ['lusage' || k FOR k IN range(1, 7)]
           || ['children', 'hhsize2', 'hhsize3', 'hhsize4', 'hhsize5plus'] || ['income' || k FOR k IN range(2, 10)]
           || ['owner', 'size_sqft'] AS names
),
csv_checked AS (
    SELECT *, len(cells) > 27 OR len(bad_positions) > 0 AS is_bad
    FROM (
        SELECT *,
               [k FOR k IN range(1, 28) IF trim(cells[k]) <> '' AND NOT CASE
                    WHEN k IN (1, 4, 5) THEN true
                    WHEN k IN (2, 3, 27) THEN regexp_full_match(trim(cells[k]), '[+-]?[0-9]+')
                        AND try_cast(cells[k] AS BIGINT) IS NOT NULL
                    WHEN k <= 12 THEN regexp_full_match(
                        lower(trim(cells[k])), '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)')
                    ELSE lower(trim(cells[k])) IN ('true', 'false', 't', 'f', 'yes', 'no', 'y', 'n', '1', '0')
                END] AS bad_positions
        FROM csv_cells
        WHERE record_no > 0
    )
),
csv_bills AS (
    SELECT file_id, nullif(cells[1], '') AS hh_id, ints[2] AS year, ints[3] AS month,
           nullif(cells[4], '') AS zipcode, nullif(cells[5], '') AS mozip,
           doubles[6] AS lusage, doubles[7] AS lusage1, doubles[8] AS lusage2, doubles[9] AS lusage3,
           doubles[10] AS lusage4, doubles[11] AS lusage5, doubles[12] AS lusage6, flags[13] AS children,
           flags[14] AS hhsize2, flags[15] AS hhsize3, flags[16] AS hhsize4, flags[17] AS hhsize5plus,
           flags[18] AS income2, flags[19] AS income3, flags[20] AS income4, flags[21] AS income5,
           flags[22] AS income6, flags[23] AS income7, flags[24] AS income8, flags[25] AS income9,
           flags[26] AS owner, ints[27] AS size_sqft
    FROM (
        SELECT file_id, cells,
               [try_cast(trim(cell) AS BIGINT) FOR cell IN cells] AS ints,
               [try_cast(trim(cell) AS DOUBLE) FOR cell IN cells] AS doubles,
               [lower(nullif(trim(cell), '')) IN ('true', 't', 'yes', 'y', '1') FOR cell IN cells] AS flags
        FROM csv_checked
        WHERE NOT is_bad
    )
),

-- Staging, applied alike to the loaded, the delivered and the uploaded bills.
staged AS (
    SELECT hh_id, year, month, zipcode, mozip,
           CASE WHEN isfinite(COLUMNS('lusage.*')) THEN COLUMNS('lusage.*') END AS '\0',
           COLUMNS('children|hhsize.*|income.*|owner|size_sqft'), try(make_date(year, month, 1)) AS period_date
    FROM raw_usage
    WHERE year BETWEEN 2010 AND 2011 AND month >= 4 AND month <= 8 AND zipcode || mozip IS NOT NULL
),
staged_deliveries AS (
    SELECT DISTINCT delivery_id, sent_at, hh_id, year, month, zipcode, mozip,
           CASE WHEN isfinite(COLUMNS('lusage.*')) THEN COLUMNS('lusage.*') END AS '\0',
           COLUMNS('children|hhsize.*|income.*|owner|size_sqft'), try(make_date(year, month, 1)) AS period_date
    FROM usage_feed
    WHERE year BETWEEN 2010 AND 2011 AND month >= 4 AND month <= 8 AND zipcode || mozip IS NOT NULL
),
staged_uploads AS (
    SELECT file_id, hh_id, year, month, zipcode, mozip,
           CASE WHEN isfinite(COLUMNS('lusage.*')) THEN COLUMNS('lusage.*') END AS '\0',
           COLUMNS('children|hhsize.*|income.*|owner|size_sqft'), try(make_date(year, month, 1)) AS period_date
    FROM csv_bills
    WHERE year BETWEEN 2010 AND 2011 AND month >= 4 AND month <= 8 AND zipcode || mozip IS NOT NULL
),

-- Staged bills with their dummies decoded.
segmented AS (
    SELECT *,
           CASE WHEN list_sum(sizes) > 1 THEN 'conflict'
                WHEN list_sum(sizes) = 1 THEN ['2', '3', '4', '5plus'][list_position(sizes, 1)]
                WHEN list_count(sizes) = 4 THEN '1' ELSE 'unknown' END AS persons,
           CASE WHEN list_sum(incomes) > 1 THEN 'conflict'
                WHEN list_sum(incomes) = 1 THEN (list_position(incomes, 1) + 1)::VARCHAR
                WHEN list_count(incomes) = 8 THEN '1' ELSE 'unknown' END AS income_band
    FROM (SELECT *, [*COLUMNS('hhsize.*')]::INT[] AS sizes, [*COLUMNS('income.*')]::INT[] AS incomes FROM staged)
),

-- The baseline imputer.
by_location AS (SELECT year, month, mozip, median(lusage) AS median1, count(lusage) AS n1 FROM staged GROUP BY ALL),
by_zipcode AS (SELECT zipcode, month, median(lusage) AS median2, count(lusage) AS n2 FROM staged GROUP BY ALL),
overall AS (SELECT median(lusage) AS median3, count(lusage) AS n3 FROM staged),
filled AS (
    SELECT staged.* REPLACE (coalesce(lusage, median1, median2, (SELECT median3 FROM overall)) AS lusage),
           staged.lusage IS NULL AS was_imputed,
           CASE WHEN staged.lusage IS NULL THEN 'median_by_mozip_zipcode_month' END AS impute_strategy
    FROM staged LEFT JOIN by_location USING (year, month, mozip) LEFT JOIN by_zipcode USING (zipcode, month)
),
curated AS (SELECT * FROM filled WHERE hh_id IS NOT NULL),

-- The current version of each delivered bill, and staging with those merged in.
current_bills AS (
    SELECT * EXCLUDE (delivery_id, sent_at), delivery_id, sent_at,
           count(*) OVER (PARTITION BY hh_id, year, month) AS n_versions
    FROM staged_deliveries
    WHERE hh_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hh_id, year, month ORDER BY sent_at DESC, delivery_id DESC) = 1
),
merged AS (
    SELECT *, NULL::BIGINT AS delivery_id, 'kept' AS action
    FROM staged ANTI JOIN current_bills USING (hh_id, year, month)
    UNION ALL
    SELECT * EXCLUDE (sent_at, n_versions), 'updated' FROM current_bills SEMI JOIN staged USING (hh_id, year, month)
    UNION ALL
    SELECT * EXCLUDE (sent_at, n_versions), 'inserted' FROM current_bills ANTI JOIN staged USING (hh_id, year, month)
),

-- Who may see which zipcodes.
policy_grantees AS (SELECT unnest(grantees) AS grantee, zipcodes FROM row_policies),
scopes AS (SELECT DISTINCT grantee, unnest(zipcodes) AS zipcode FROM policy_grantees)
