-- uses: volume_files
SELECT object_key, station, file_ts, size_bytes,
       row_number() OVER (PARTITION BY station ORDER BY file_ts, object_key)::int AS file_rank
FROM volume_files
WHERE file_ts BETWEEN TIMESTAMP '2024-11-01 00:00:00' AND TIMESTAMP '2024-11-01 06:00:00'
