-- uses: regrid_nearest, scans
SELECT time_bucket(INTERVAL 10 MINUTE, volume_ts) AS frame_ts, iy, ix, station, scan_rank, dbzh
FROM regrid_nearest JOIN scans USING (sweep_id) JOIN radar_volumes USING (volume_id)
WHERE dbzh <> -33
