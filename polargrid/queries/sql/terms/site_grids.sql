-- uses: rays
SELECT DISTINCT sweep_id, 80 AS n, lat0 - 0.5 AS lat_min, lat0 + 0.5 AS lat_max, lon0 - 0.5 AS lon_min,
       lon0 + 0.5 AS lon_max
FROM rays
