-- uses: volume_files, archive_gaps
SELECT station, min(file_ts) AS session_start, max(file_ts) AS session_end, count(*) AS n_files
FROM (
    SELECT *, (SELECT count(*) FROM archive_gaps g WHERE g.station = f.station AND gap_end <= file_ts) AS gaps_before
    FROM volume_files f WHERE version IS NOT NULL
)
GROUP BY station, gaps_before
