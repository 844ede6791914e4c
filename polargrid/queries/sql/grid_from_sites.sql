-- uses: network_grid
SELECT iy::int AS iy, ix::int AS ix, lat_min + iy * (lat_max - lat_min) / (n - 1) AS lat,
       lon_min + ix * (lon_max - lon_min) / (n - 1) AS lon
FROM network_grid, range(n) AS y(iy), range(n) AS x(ix)
