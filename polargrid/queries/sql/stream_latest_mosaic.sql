-- uses: gates_near_cells
SELECT iy, ix, ray_ts AS observed_at, station, dbzh
FROM gates_near_cells
WHERE isfinite(dbzh) AND ray_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY iy, ix ORDER BY ray_ts DESC, distance, sweep_id, ray_idx, gate_idx) = 1
