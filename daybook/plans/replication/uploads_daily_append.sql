SELECT * FROM document_uploads WHERE created_at < '2024-12-16'
