-- uses: fitted_grids as target_grids, adaptive_cells, first_scans, valid_gates
SELECT sweep_id, moment, n_valid AS n_sources, coalesce(min(c.cutoff), 0.05) AS cutoff,
       count(reading) / 10000 AS coverage, avg(reading) AS mean_value
FROM first_scans JOIN (SELECT DISTINCT sweep_id, moment, n_valid FROM valid_gates) USING (sweep_id)
     LEFT JOIN adaptive_cells c USING (sweep_id, moment)
GROUP BY sweep_id, moment, n_valid
