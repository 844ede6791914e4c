-- uses: rays
SELECT sweep_id, ray_idx, azimuth, range_m[1:-1:10] AS range_m, dbzh[1:-1:10] AS dbzh, rhohv[1:-1:10] AS rhohv,
       zdr[1:-1:10] AS zdr, phidp[1:-1:10] AS phidp, vradh[1:-1:10] AS vradh, ccorh[1:-1:10] AS ccorh
FROM rays LEFT JOIN radar_sweeps USING (sweep_id)
WHERE ray_idx % 10 = 0
