SELECT * FROM grid_stores
WHERE error_text IS NULL AND coordinate_system = 'cartesian' AND ny >= 2 AND nx >= 2 AND chunk_ny >= 1 AND chunk_nx >= 1
  AND isfinite(lat_min) AND isfinite(lat_max) AND isfinite(lon_min) AND isfinite(lon_max)
  AND lat_min < lat_max AND lon_min < lon_max
