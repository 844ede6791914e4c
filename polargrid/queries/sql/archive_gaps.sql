-- uses: volume_files
SELECT station, lag(file_ts) OVER (PARTITION BY station ORDER BY file_ts) AS gap_start, file_ts AS gap_end,
       date_diff('second', gap_start, file_ts) AS gap_seconds
FROM (SELECT DISTINCT station, file_ts FROM volume_files WHERE version IS NOT NULL)
QUALIFY gap_seconds > 900
