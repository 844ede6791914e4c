-- uses: requests, extract_stations, extract_time_window
SELECT request_id, query_text AS raw_query, stations, start_ts, end_ts,
       if(stations <> [] AND start_ts IS NOT NULL, 0.7, 0.3)::double AS confidence,
       CASE WHEN stations = [] THEN 'no_stations' WHEN start_ts IS NULL THEN 'bad_time'
            WHEN start_ts >= end_ts THEN 'bad_order' WHEN end_ts < start_ts + INTERVAL 300 SECOND THEN 'too_short'
            WHEN end_ts >= start_ts + INTERVAL 8 DAY THEN 'too_long' END AS issue
FROM requests JOIN extract_stations USING (request_id) JOIN extract_time_window USING (request_id)
