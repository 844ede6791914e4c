-- uses: validate_batch_requests, validate_stations, volume_files
SELECT job_id, object_key, station, file_ts, size_bytes,
       row_number() OVER (PARTITION BY job_id, station ORDER BY file_ts, object_key)::int AS file_rank
FROM batch_requests JOIN validate_batch_requests USING (job_id) JOIN validate_stations USING (job_id)
     JOIN volume_files ON list_contains(valid_codes, station) AND file_ts BETWEEN start_ts AND end_ts
WHERE accepted AND version IS NOT NULL
QUALIFY file_rank <= coalesce(max_files_per_station, 24)
