-- uses: moment_counts
SELECT sweep_id, dbzh_outside = 0 AS dbzh_bounds, rhohv_outside = 0 AS rhohv_bounds, zdr_outside = 0 AS zdr_bounds,
       dbzh_outside, rhohv_outside, zdr_outside
FROM (
    SELECT sweep_id, min(n_outside) FILTER (moment = 'DBZH') AS dbzh_outside,
           min(n_outside) FILTER (moment = 'RHOHV') AS rhohv_outside,
           min(n_outside) FILTER (moment = 'ZDR') AS zdr_outside
    FROM moment_counts GROUP BY sweep_id
)
