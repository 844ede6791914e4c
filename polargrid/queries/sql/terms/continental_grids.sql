SELECT sweep_id, n, 20::double AS lat_min, 50::double AS lat_max, -130::double AS lon_min, -60::double AS lon_max
FROM radar_sweeps, (SELECT grid_size AS n FROM batch_requests WHERE grid_size >= 2 UNION SELECT 100)
