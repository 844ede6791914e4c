-- uses: scans, rays
WITH steps AS (
    SELECT sweep_id, coalesce(lead(bearing) OVER around, min(bearing) OVER around + 360) - bearing AS step
    FROM (SELECT DISTINCT sweep_id, (azimuth % 360 + 360) % 360 AS bearing FROM rays WHERE isfinite(azimuth))
    WINDOW around AS (PARTITION BY sweep_id ORDER BY bearing)
)
SELECT sweep_id, count(ray_idx) AS n_rays,
       (SELECT count(*) FROM radar_rays r WHERE r.sweep_id = scans.sweep_id) - count(ray_idx) AS n_copies,
       greatest(max(ray_idx)::bigint + 1, 0) - count(*) FILTER (ray_idx >= 0) AS n_lost,
       count(*) FILTER (n_gates < len(range_m)) AS n_short,
       (SELECT max(step) FROM steps WHERE steps.sweep_id = scans.sweep_id) AS max_azimuth_gap
FROM scans LEFT JOIN rays USING (sweep_id)
GROUP BY sweep_id
