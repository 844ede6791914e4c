-- uses: gates_near_cells, scans
SELECT volume_id, level::int AS iz, iy, ix, sweep_id, dbzh
FROM (
    SELECT *, CASE WHEN isfinite(elevation)
                   THEN floor((coalesce(altitude, 0) + range_m * sin(radians(elevation))) / 1000 + 0.5) END AS level
    FROM gates_near_cells WHERE isfinite(dbzh) AND dbzh <> -33
) JOIN scans USING (sweep_id)
WHERE level BETWEEN 0 AND 9
QUALIFY row_number() OVER (PARTITION BY volume_id, level, iy, ix ORDER BY distance, sweep_id, ray_idx, gate_idx) = 1
