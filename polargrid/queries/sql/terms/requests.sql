SELECT DISTINCT * FROM text_requests
