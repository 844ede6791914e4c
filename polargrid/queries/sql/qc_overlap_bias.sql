-- uses: framed_echoes
WITH seen AS (SELECT frame_ts, iy, ix, station, avg(dbzh) AS dbzh FROM framed_echoes WHERE scan_rank = 1 GROUP BY ALL)
SELECT a.station AS station_a, b.station AS station_b, count(*) AS n_samples, avg(a.dbzh - b.dbzh) AS mean_diff
FROM seen a JOIN seen b USING (frame_ts, iy, ix)
WHERE a.station < b.station
GROUP BY ALL
