WITH counts AS (
    SELECT file_id, count(record_no) AS n_records, count(*) FILTER (is_bad) AS n_bad,
           count(*) FILTER (NOT is_bad) AS n_loaded, count(*) FILTER (NOT is_bad AND len(cells) < 27) AS n_short
    FROM usage_files LEFT JOIN csv_checked USING (file_id)
    GROUP BY file_id
),
headers AS (SELECT file_id, [lower(trim(cell)) FOR cell IN cells] AS header FROM csv_cells WHERE record_no = 0)
SELECT file_id, object_name, n_records, n_bad, n_loaded, n_short,
       coalesce(header = (SELECT names FROM bill_columns), false) AS header_ok,
       nullif(min(file_id) OVER (PARTITION BY csv_text), file_id) AS copy_of
FROM usage_files JOIN counts USING (file_id) LEFT JOIN headers USING (file_id)
