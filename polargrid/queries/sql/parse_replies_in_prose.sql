-- uses: reply_objects
SELECT request_id,
       CASE WHEN reply_text IS NULL THEN 'no_reply' WHEN NOT is_object THEN 'bad_json'
            WHEN coalesce(o.stations, []) = [] THEN 'no_stations' WHEN list_count(times) < 2 THEN 'bad_time'
            WHEN times[1] >= times[2] THEN 'bad_order' ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN o.stations END AS stations,
       CASE WHEN outcome = 'ok' THEN times[1] END AS start_ts,
       CASE WHEN outcome = 'ok' THEN times[2] END AS end_ts,
       CASE WHEN outcome = 'ok' THEN coalesce(o.confidence, 0) END AS confidence,
       CASE WHEN outcome = 'ok' THEN list_sort(list_filter(
           names, lambda name: name NOT IN ('stations', 'start_time', 'end_time', 'confidence',
                               'reasoning'))) END AS extra_keys
FROM reply_objects o
WHERE way = 'prose'
