-- uses: network_grid, placed_gates, scans, qc_report
WITH in_rows AS (
    SELECT *, (lat_max - lat_min) / (n - 1) AS dy, (lon_max - lon_min) / (n - 1) AS dx,
           floor((lat_flat - lat_min) / dy) + unnest([-1, 0, 1, 2]) AS iy
    FROM placed_gates, network_grid
), in_cells AS (
    SELECT *, floor((lon_flat - lon_min) / dx) + unnest([-1, 0, 1, 2]) AS ix FROM in_rows
), cells AS (
    SELECT sweep_id, dbzh, sqrt((lat_flat - lat_min - iy * dy) ** 2 + (lon_flat - lon_min - ix * dx) ** 2) AS distance
    FROM in_cells
    WHERE distance <= 0.01 AND iy BETWEEN 0 AND n - 1 AND ix BETWEEN 0 AND n - 1
    QUALIFY row_number() OVER (PARTITION BY sweep_id, iy, ix ORDER BY distance, ray_idx, gate_idx) = 1
)
SELECT sweep_id, station, volume_ts, group_name, count(distance) AS n_cells,
       avg(dbzh) FILTER (isfinite(dbzh)) AS dbzh_mean,
       dbzh_bounds, dbzh_coverage, mean_correlation
FROM scans JOIN qc_report USING (sweep_id) LEFT JOIN cells USING (sweep_id)
WHERE scan_rank <= 3 AND sweep_id IN (SELECT sweep_id FROM radar_rays WHERE coalesce(dbzh, rhohv, zdr) IS NOT NULL)
GROUP BY ALL
