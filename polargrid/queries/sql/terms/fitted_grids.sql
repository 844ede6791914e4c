-- uses: grid_from_coverage, first_scans
SELECT sweep_id, 100 AS n, lat_min, lat_max, lon_min, lon_max FROM grid_from_coverage JOIN first_scans USING (sweep_id)
