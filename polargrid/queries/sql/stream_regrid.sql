-- uses: regrid_nearest
SELECT sweep_id, iy, ix, ray_idx, gate_idx, dbzh FROM regrid_nearest
