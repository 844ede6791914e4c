-- uses: moment_counts
SELECT sweep_id, coalesce(min(n_points) FILTER (moment = 'DBZH'), 0) AS total_points,
       min(n_valid) FILTER (moment = 'DBZH') / nullif(total_points, 0) AS dbzh_coverage,
       min(n_valid) FILTER (moment = 'RHOHV') / nullif(total_points, 0) AS rhohv_coverage,
       min(n_valid) FILTER (moment = 'ZDR') / nullif(total_points, 0) AS zdr_coverage,
       min(n_valid) FILTER (moment = 'PHIDP') / nullif(total_points, 0) AS phidp_coverage
FROM moment_counts
GROUP BY sweep_id
