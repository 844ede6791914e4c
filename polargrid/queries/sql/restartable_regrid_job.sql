-- uses: regrid_nearest, scans
SELECT volume_id, station, volume_ts::date AS volume_day,
       if(volume_day = (SELECT min(volume_ts)::date FROM radar_volumes), 1, 2) AS attempt,
       count(iy) AS n_cells, max(dbzh) AS dbzh_max
FROM radar_volumes LEFT JOIN scans USING (volume_id) LEFT JOIN regrid_nearest USING (sweep_id)
GROUP BY volume_id, station, volume_ts
