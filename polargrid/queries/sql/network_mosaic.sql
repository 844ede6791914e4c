-- uses: framed_echoes
SELECT frame_ts, iy, ix, max(dbzh) AS dbzh_max, first(station ORDER BY dbzh DESC, station) AS top_station,
       count(DISTINCT station)::int AS n_stations
FROM framed_echoes
GROUP BY ALL
