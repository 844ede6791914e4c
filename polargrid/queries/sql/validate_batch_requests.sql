-- uses: validate_stations
WITH timed AS (
    SELECT *, list_transform([start_time, end_time], lambda t:
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d-\d\d:\d\d') AND t NOT LIKE '0000%'
             THEN try_strptime(t, '%Y-%m-%d-%H:%M') END) AS times
    FROM batch_requests JOIN validate_stations USING (job_id)
)
SELECT job_id, times[1] AS start_ts, times[2] AS end_ts,
       list_filter([
           CASE WHEN valid_codes = [] THEN 'no_stations' END,
           CASE WHEN list_count(times) < 2 THEN 'bad_time' END,
           CASE WHEN start_ts >= end_ts THEN 'bad_order' END,
           CASE WHEN max_files_per_station < 1 THEN 'bad_limit' END,
           CASE WHEN grid_size < 2 THEN 'bad_grid' END,
           CASE WHEN NOT regexp_full_match(include_sweeps || ',', '[aA][lL][lL],|([ \t\r\n]*\d{1,9}[ \t\r\n]*,)+')
                THEN 'bad_sweeps' END
       ], lambda error: error IS NOT NULL) AS errors,
       errors = [] AS accepted,
       CASE WHEN start_ts < end_ts AND end_ts < start_ts + INTERVAL 300 SECOND THEN 'too_short'
            WHEN end_ts >= start_ts + INTERVAL 8 DAY THEN 'too_long' END AS warning
FROM timed
