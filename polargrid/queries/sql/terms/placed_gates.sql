-- uses: scan_gates, rays
SELECT g.*, lat0, lon0, location_defaulted, altitude,
       lat0 + range_m * cos(radians(g.azimuth)) / 111000 AS lat_flat,
       lon0 + range_m * sin(radians(g.azimuth)) / (111000 * cos(radians(lat0))) AS lon_flat,
       lat0 + range_m * cos(radians(g.azimuth)) / (6371000 * pi() / 180) AS lat_sphere,
       lon0 + range_m * sin(radians(g.azimuth)) / (6371000 * pi() / 180 * cos(radians(lat0))) AS lon_sphere
FROM scan_gates g JOIN rays USING (sweep_id, ray_idx)
WHERE isfinite(g.azimuth) AND isfinite(range_m)
