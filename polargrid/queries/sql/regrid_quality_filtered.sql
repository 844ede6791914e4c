-- uses: gates_near_cells
SELECT sweep_id, iy, ix, dbzh, rhohv, if(isfinite(g.zdr) AND g.zdr <> -33, g.zdr, NULL) AS zdr
FROM gates_near_cells g
WHERE dbzh BETWEEN -40 AND 70 AND dbzh <> -33 AND rhohv > 0.9 AND rhohv <= 1
  AND (g.zdr IS NULL OR NOT isfinite(g.zdr) OR g.zdr = -33 OR g.zdr BETWEEN -5 AND 8)
QUALIFY row_number() OVER (PARTITION BY sweep_id, iy, ix ORDER BY distance, ray_idx, gate_idx) = 1
