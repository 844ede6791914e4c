-- uses: rays
SELECT sweep_id, ray_idx, (i - 1)::int AS gate_idx, station, azimuth, elevation, ray_ts, range_m[i] AS range_m,
       dbzh, rhohv, zdr, phidp, vradh, ccorh
FROM (
    SELECT sweep_id, ray_idx, station, azimuth, elevation, ray_ts, unnest(range(1, n_gates + 1)) AS i,
           unnest(dbzh) AS dbzh, unnest(rhohv) AS rhohv, unnest(zdr) AS zdr, unnest(phidp) AS phidp,
           unnest(vradh) AS vradh, unnest(ccorh) AS ccorh
    FROM rays
) LEFT JOIN radar_sweeps USING (sweep_id)
