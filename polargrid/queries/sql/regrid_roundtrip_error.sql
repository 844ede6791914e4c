-- uses: placed_gates, regrid_nearest
WITH points AS (
    SELECT sweep_id, ray_idx, gate_idx, dbzh, (lat_flat - 39) * 99 / 2 AS y, (lon_flat + 97) * 99 / 2 AS x
    FROM placed_gates WHERE isfinite(dbzh) AND dbzh <> -33
), corners AS (
    SELECT *, least(floor(y), 98) + unnest([0, 0, 1, 1]) AS iy, least(floor(x), 98) + unnest([0, 1, 0, 1]) AS ix
    FROM points
), errors AS (
    SELECT sweep_id, CASE WHEN count(c.dbzh) = 4 AND y BETWEEN 0 AND 99 AND x BETWEEN 0 AND 99
                          THEN sum(c.dbzh * (1 - abs(y - iy)) * (1 - abs(x - ix))) - p.dbzh END AS error
    FROM corners p
         LEFT JOIN (SELECT sweep_id, iy, ix, dbzh FROM regrid_nearest WHERE dbzh <> -33) c USING (sweep_id, iy, ix)
    GROUP BY sweep_id, ray_idx, gate_idx, p.dbzh, y, x
)
SELECT sweep_id, count(*) AS n_gates, count(error) AS n_compared, avg(error) AS mean_error,
       sqrt(avg(error ** 2)) AS rms_error
FROM errors
GROUP BY sweep_id
