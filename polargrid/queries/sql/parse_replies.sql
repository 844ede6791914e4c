-- uses: reply_objects
SELECT request_id,
       is_object AND list_count(times) = 2 AND (no_stations OR o.stations IS NOT NULL)
                 AND (no_confidence OR o.confidence IS NOT NULL) AS parsed,
       CASE WHEN parsed THEN o.stations END AS stations,
       if(parsed, times[1], TIMESTAMP '2024-11-01 00:00:00') AS start_ts,
       if(parsed, times[2], TIMESTAMP '2024-11-01 06:00:00') AS end_ts,
       if(parsed, coalesce(o.confidence, 0.8), 0.3) AS confidence
FROM reply_objects o
WHERE way = 'fenced'
