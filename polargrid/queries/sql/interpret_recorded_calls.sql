-- uses: parse_replies, parse_text_requests, recorded_calls as requests
SELECT request_id, if(parsed, 'model', 'rules') AS parsed_by, if(parsed, m.stations, r.stations) AS stations,
       if(parsed, m.start_ts, r.start_ts) AS start_ts, if(parsed, m.end_ts, r.end_ts) AS end_ts,
       if(parsed, m.confidence, r.confidence) AS confidence,
       CASE WHEN reply_text IS NULL THEN coalesce(error_text, 'no reply')
            WHEN NOT parsed THEN 'unusable reply' END AS fallback_reason
FROM requests JOIN parse_replies m USING (request_id) JOIN parse_text_requests r USING (request_id)
