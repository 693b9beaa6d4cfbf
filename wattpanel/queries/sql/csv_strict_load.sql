SELECT * FROM csv_bills WHERE file_id NOT IN (SELECT file_id FROM csv_checked WHERE is_bad)
