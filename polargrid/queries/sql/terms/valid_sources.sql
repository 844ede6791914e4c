-- uses: placed_gates
SELECT sweep_id, ray_idx, gate_idx, azimuth, range_m, lat0, lon0, lat_sphere AS lat, lon_sphere AS lon,
       upper(name) AS moment, reading, count(*) OVER (PARTITION BY sweep_id, name) AS n_valid
FROM placed_gates UNPIVOT (reading FOR name IN (dbzh, rhohv, zdr, phidp))
WHERE isfinite(reading) AND reading <> -33
