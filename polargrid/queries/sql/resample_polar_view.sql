-- uses: gridded_stores, filled_cells
WITH points AS (
    SELECT store_id, ny, nx, a::int AS angle_idx, r::int AS radius_idx,
           if(isfinite(latitude), latitude, (lat_min + lat_max) / 2) + 2 * r / 99 * cos(radians(360 * a / 179)) AS lat,
           if(isfinite(longitude), longitude,
              (lon_min + lon_max) / 2) + 2 * r / 99 * sin(radians(360 * a / 179)) AS lon,
           (lat - lat_min) / ((lat_max - lat_min) / (ny - 1)) AS y,
           (lon - lon_min) / ((lon_max - lon_min) / (nx - 1)) AS x
    FROM gridded_stores LEFT JOIN radar_sites USING (station), range(180) AS angles(a), range(100) AS radii(r)
    WHERE lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
), corners AS (
    SELECT *, least(floor(y), ny - 2)::int + unnest([0, 0, 1, 1]) AS iy,
           least(floor(x), nx - 2)::int + unnest([0, 1, 0, 1]) AS ix
    FROM points
)
SELECT store_id, angle_idx, radius_idx, lat, lon, sum(value * (1 - abs(y - iy)) * (1 - abs(x - ix))) AS dbzh
FROM corners JOIN filled_cells USING (store_id, iy, ix)
WHERE moment = 'DBZH'
GROUP BY ALL
HAVING count(*) = 4
