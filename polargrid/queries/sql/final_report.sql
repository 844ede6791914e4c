-- uses: site_grids as target_grids, adaptive_cells, first_scans, valid_gates, moment_counts
SELECT sweep_id, moment, station, n_points AS input_points, 100 * n_valid / n_points AS polar_pct,
       6400::bigint AS output_points, 100 * count(reading) / 6400 AS grid_pct, avg(reading) AS mean_value,
       min(reading) AS min_value, max(reading) AS max_value, 1 / 79 AS resolution_deg, 111 / 79 AS resolution_km
FROM first_scans JOIN (SELECT DISTINCT sweep_id, moment FROM valid_gates) USING (sweep_id)
     JOIN moment_counts USING (sweep_id, moment) LEFT JOIN adaptive_cells USING (sweep_id, moment)
GROUP BY sweep_id, moment, station, n_points, n_valid
