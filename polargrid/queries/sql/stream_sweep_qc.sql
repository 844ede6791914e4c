-- uses: sweep_contents, qc_bounds, qc_coverage, qc_signal
SELECT sweep_id, n_rays, dbzh_coverage, coalesce(b.dbzh_outside, 0) AS dbzh_outside, mean_correlation,
       high_correlation_fraction
FROM sweep_contents JOIN qc_bounds b USING (sweep_id) JOIN qc_coverage USING (sweep_id) JOIN qc_signal USING (sweep_id)
