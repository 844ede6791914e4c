-- uses: network_mosaic
WITH RECURSIVE strong AS (
    SELECT frame_ts, iy, ix, dbzh_max AS dbzh FROM network_mosaic WHERE dbzh_max >= 30
), reached AS (
    SELECT *, iy * 100 + ix AS origin FROM strong
    UNION
    SELECT s.*, origin
    FROM reached r, (VALUES (-1), (0), (1)) AS y(up), (VALUES (-1), (0), (1)) AS x(across), strong s
    WHERE s.frame_ts = r.frame_ts AND s.iy = r.iy + up AND s.ix = r.ix + across AND s.iy * 100 + s.ix > origin
)
SELECT frame_ts, region_id, count(*) AS n_cells, min(iy) AS iy_min, max(iy) AS iy_max, min(ix) AS ix_min,
       max(ix) AS ix_max, max(dbzh) AS dbzh_max
FROM (SELECT frame_ts, iy, ix, dbzh, min(origin) AS region_id FROM reached GROUP BY ALL)
GROUP BY ALL
