SELECT DISTINCT * REPLACE (if(error_text IS NULL, reply_text, NULL) AS reply_text) FROM model_calls
