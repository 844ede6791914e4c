-- uses: regrid_nearest
WITH filled AS (
    SELECT * FROM (SELECT sweep_id, iy, ix, unnest(['DBZH', 'RHOHV', 'ZDR', 'PHIDP', 'CCORH']) AS moment,
                          unnest([dbzh, rhohv, zdr, phidp, ccorh]) AS value FROM regrid_nearest)
    WHERE value IS NOT NULL
), places AS (
    SELECT *, chunk_y * 25 + p // 25 AS iy, chunk_x * 25 + p % 25 AS ix
    FROM (SELECT DISTINCT sweep_id, moment, iy // 25 AS chunk_y, ix // 25 AS chunk_x FROM filled),
         range(625) AS block(p)
)
SELECT sweep_id, moment, chunk_y, chunk_x, chunk_y * 25 AS y0, chunk_x * 25 AS x0, 25 AS n_rows, 25 AS n_cols,
       list(value ORDER BY p) AS cells
FROM places LEFT JOIN filled USING (sweep_id, moment, iy, ix)
GROUP BY sweep_id, moment, chunk_y, chunk_x
