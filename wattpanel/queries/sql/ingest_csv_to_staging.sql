SELECT * EXCLUDE (file_id) FROM staged_uploads
