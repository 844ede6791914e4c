-- uses: fitted_grid_job, moment_counts, first_scans, valid_sources
WITH thinned AS (
    SELECT sweep_id, moment, count(DISTINCT (iy, ix)) / 6400 AS reached
    FROM valid_sources, range(80) AS y(iy), range(80) AS x(ix)
    WHERE ray_idx % 10 = 0 AND gate_idx % 10 = 0
      AND sqrt((lat - (lat0 - 0.5 + iy / 79)) ** 2 + (lon - (lon0 - 0.5 + ix / 79)) ** 2) <= 0.01
    GROUP BY ALL
)
SELECT sweep_id, moment, n_valid / n_points AS polar_coverage, coalesce(reached, 0) AS old_coverage,
       coalesce(coverage, 0) AS new_coverage, coalesce(polar_coverage / reached, 'infinity'::double) AS loss_factor,
       new_coverage / reached AS improvement
FROM first_scans JOIN moment_counts USING (sweep_id) LEFT JOIN thinned USING (sweep_id, moment)
     LEFT JOIN fitted_grid_job USING (sweep_id, moment)
WHERE n_points > 0 AND moment IN ('DBZH', 'RHOHV', 'ZDR', 'PHIDP')
