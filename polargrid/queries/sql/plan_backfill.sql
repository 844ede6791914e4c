-- uses: volume_files
SELECT object_key, f.station, file_ts, size_bytes, last_modified, count(store_id) AS n_attempts,
       CASE WHEN n_attempts = 0 THEN 'never' WHEN count(error_text) = n_attempts THEN 'failed'
            WHEN max(written_at) FILTER (error_text IS NULL) < last_modified THEN 'stale' END AS reason
FROM volume_files f LEFT JOIN grid_stores s ON s.station = f.station AND volume_ts = file_ts
WHERE version IS NOT NULL
GROUP BY object_key, f.station, file_ts, size_bytes, last_modified
HAVING reason IS NOT NULL
