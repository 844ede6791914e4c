-- uses: site_grids as target_grids, adaptive_cells
SELECT sweep_id, iy, ix, min(reading) FILTER (moment = 'DBZH') AS dbzh, min(reading) FILTER (moment = 'RHOHV') AS rhohv,
       min(reading) FILTER (moment = 'ZDR') AS zdr, min(reading) FILTER (moment = 'PHIDP') AS phidp
FROM adaptive_cells
GROUP BY ALL
