-- uses: match_batch_requests, decoded_keys, scans, select_sweeps
-- uses: qc_bounds, qc_coverage, qc_signal, continental_reflectivity
WITH chosen AS (
    SELECT job_id, sweep_id, object_key, coalesce(grid_size, 100) AS n,
           station || strftime(file_ts, '_%Y%m%d_%H%M%S_') || group_name AS output_id
    FROM match_batch_requests JOIN batch_requests USING (job_id) JOIN decoded_keys USING (object_key)
         JOIN scans USING (volume_id)
    WHERE lower(coalesce(include_sweeps, 'all')) = 'all'
       OR list_contains(try_cast(string_split(include_sweeps, ',') AS bigint[]), sweep_number)
    QUALIFY row_number() OVER (PARTITION BY job_id, object_key ORDER BY scan_rank) <= 3
)
SELECT job_id, sweep_id, object_key, output_id, dbzh_bounds, dbzh_coverage, mean_correlation,
       coalesce(n_cells, 0) AS dbzh_cells, dbzh_mean
FROM chosen JOIN select_sweeps USING (sweep_id) JOIN qc_bounds USING (sweep_id) JOIN qc_coverage USING (sweep_id)
     JOIN qc_signal USING (sweep_id) LEFT JOIN continental_reflectivity USING (sweep_id, n)
WHERE has_moments
