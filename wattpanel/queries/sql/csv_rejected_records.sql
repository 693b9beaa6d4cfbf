SELECT file_id, record_no,
       CASE WHEN len(cells) > 27 THEN 'extra_cells' ELSE 'bad_cell' END AS reason,
       list_select((SELECT names FROM bill_columns), bad_positions) AS bad_columns,
       cells[bad_positions[1]] AS first_bad_value
FROM csv_checked
WHERE is_bad
