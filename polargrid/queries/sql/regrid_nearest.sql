-- uses: gates_near_cells
SELECT sweep_id, iy, ix, ray_idx, gate_idx, distance, if(isfinite(dbzh), dbzh, NULL) AS dbzh,
       if(isfinite(rhohv), rhohv, NULL) AS rhohv, if(isfinite(zdr), zdr, NULL) AS zdr,
       if(isfinite(phidp), phidp, NULL) AS phidp, if(isfinite(ccorh), ccorh, NULL) AS ccorh
FROM gates_near_cells
QUALIFY row_number() OVER (PARTITION BY sweep_id, iy, ix ORDER BY distance, ray_idx, gate_idx) = 1
