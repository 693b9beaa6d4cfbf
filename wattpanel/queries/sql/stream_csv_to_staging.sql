SELECT * FROM staged_uploads
