-- uses: moment_counts
SELECT sweep_id, coalesce(c.n_valid, 0) AS n_valid, total / nullif(c.n_valid, 0) AS mean_correlation,
       n_high / nullif(c.n_valid, 0) AS high_correlation_fraction
FROM moment_counts c
WHERE moment = 'RHOHV'
