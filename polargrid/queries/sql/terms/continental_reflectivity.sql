-- uses: continental_grids as target_grids, adaptive_cells
SELECT sweep_id, n, count(*) AS n_cells, avg(reading) AS dbzh_mean
FROM adaptive_cells WHERE moment = 'DBZH' GROUP BY ALL
