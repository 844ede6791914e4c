-- uses: scans, moment_counts
SELECT station, volume_ts::date AS volume_day, count(DISTINCT volume_id) AS n_volumes,
       count(DISTINCT sweep_id) AS n_scans,
       count(DISTINCT sweep_id) FILTER (n_outside > 0) AS n_out_of_bounds,
       sum(n_valid) FILTER (moment = 'DBZH') / nullif(sum(n_points) FILTER (moment = 'DBZH'), 0) AS dbzh_coverage,
       sum(total) FILTER (moment = 'RHOHV') / nullif(sum(n_valid) FILTER (moment = 'RHOHV'), 0) AS mean_correlation,
       sum(n_high) FILTER (moment = 'RHOHV') / nullif(sum(n_valid) FILTER (moment = 'RHOHV'),
                           0) AS high_correlation_fraction
FROM radar_volumes LEFT JOIN (scans JOIN moment_counts USING (sweep_id)) USING (volume_id)
GROUP BY ALL
