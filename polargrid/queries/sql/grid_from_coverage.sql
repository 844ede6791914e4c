-- uses: rays, placed_gates
WITH echoes AS (
    SELECT sweep_id, count(*) AS n, min(lat_sphere) AS south, max(lat_sphere) AS north,
           min(lon_sphere) AS west, max(lon_sphere) AS east
    FROM placed_gates WHERE dbzh <> -33 GROUP BY sweep_id
)
SELECT sweep_id, coalesce(n, 0) AS n_echo_gates, n IS NOT NULL AS fitted,
       coalesce(south - (north - south) / 10, lat0 - 1) AS lat_min,
       coalesce(north + (north - south) / 10, lat0 + 1) AS lat_max,
       coalesce(west - (east - west) / 10, lon0 - 1) AS lon_min,
       coalesce(east + (east - west) / 10, lon0 + 1) AS lon_max
FROM (SELECT DISTINCT sweep_id, lat0, lon0 FROM rays) LEFT JOIN echoes USING (sweep_id)
