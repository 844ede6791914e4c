-- uses: extract_stations, extract_time_window, parse_replies
SELECT time_rule, count(*) AS n_requests, count(*) FILTER (parsed) AS n_compared,
       count(*) FILTER (same_stations) AS n_same_stations, count(*) FILTER (same_window) AS n_same_window,
       count(*) FILTER (same_stations AND same_window) AS n_same_both
FROM (
    SELECT time_rule, parsed,
           parsed AND list_has_all(s.stations, r.stations) AND list_has_all(r.stations, s.stations) AS same_stations,
           parsed AND date_trunc('minute', w.start_ts) = date_trunc('minute', r.start_ts)
                  AND date_trunc('minute', w.end_ts) = date_trunc('minute', r.end_ts) AS same_window
    FROM extract_stations s JOIN extract_time_window w USING (request_id) JOIN parse_replies r USING (request_id)
)
GROUP BY time_rule
