-- uses: parse_replies, discover_stations, volume_files
WITH wanted AS (
    SELECT request_id, start_ts, end_ts, unnest(stations) AS station FROM parse_replies
    UNION
    SELECT request_id, start_ts, end_ts, station
    FROM parse_replies JOIN discover_stations ON file_day = start_ts::date
    WHERE in_default_run AND coalesce(stations, []) = []
)
SELECT request_id, object_key, station, file_ts,
       row_number() OVER (PARTITION BY request_id, station ORDER BY file_ts, object_key)::int AS file_rank
FROM wanted JOIN volume_files USING (station)
WHERE file_ts BETWEEN date_trunc('minute', start_ts) AND date_trunc('minute', end_ts)
QUALIFY file_rank <= 3
