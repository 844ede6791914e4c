-- uses: parse_text_requests, volume_files, decoded_keys, scans, select_sweeps, continental_reflectivity
WITH jobs AS (
    SELECT request_id, stations, date_trunc('minute', start_ts) AS opens, date_trunc('minute', end_ts) AS closes
    FROM parse_text_requests
), files AS (
    SELECT request_id, object_key, station, file_ts
    FROM jobs JOIN volume_files ON list_contains(stations, station) AND file_ts BETWEEN opens AND closes
    WHERE opens < closes AND version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, station ORDER BY file_ts, object_key) <= 10
), chosen AS (
    SELECT files.*, sweep_id, 100 AS n
    FROM files JOIN decoded_keys USING (object_key) JOIN scans USING (volume_id)
    WHERE sweep_number IN (0, 1, 2)
    QUALIFY row_number() OVER (PARTITION BY request_id, object_key ORDER BY scan_rank) <= 3
), outputs AS (
    SELECT request_id, count(*) AS n_saved, list(DISTINCT station ORDER BY station) AS processed,
           min(file_ts) AS earliest, max(file_ts) AS latest, sum(n_cells)::bigint AS n_cells
    FROM chosen JOIN select_sweeps USING (sweep_id) LEFT JOIN continental_reflectivity USING (sweep_id, n)
    WHERE has_moments
    GROUP BY request_id
)
SELECT request_id, CASE WHEN opens IS NULL OR opens >= closes THEN 'rejected'
       WHEN n_found IS NULL THEN 'no_files' ELSE 'done' END AS status,
       coalesce(n_found, 0) AS n_files, coalesce(n_saved, 0) AS n_outputs,
       coalesce(processed, []) AS stations_processed,
       earliest, latest, coalesce(n_cells, 0) AS dbzh_cells
FROM jobs LEFT JOIN (SELECT request_id, count(*) AS n_found FROM files GROUP BY ALL) USING (request_id)
     LEFT JOIN outputs USING (request_id)
