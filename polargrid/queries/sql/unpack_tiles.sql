-- uses: moments_long
SELECT store_id, iy, ix, lat_min + iy * (lat_max - lat_min) / (ny - 1) AS lat,
       lon_min + ix * (lon_max - lon_min) / (nx - 1) AS lon,
       min(reading) FILTER (moment = 'DBZH') AS dbzh, min(reading) FILTER (moment = 'RHOHV') AS rhohv,
       min(reading) FILTER (moment = 'ZDR') AS zdr, min(reading) FILTER (moment = 'PHIDP') AS phidp,
       min(reading) FILTER (moment = 'VRADH') AS vradh, min(reading) FILTER (moment = 'CCORH') AS ccorh
FROM moments_long JOIN grid_stores USING (store_id)
GROUP BY ALL
