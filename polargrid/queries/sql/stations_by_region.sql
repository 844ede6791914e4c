-- uses: station_folders
SELECT file_day, substr(station, 2, 1) AS region, string_agg(DISTINCT station, ', ' ORDER BY station) AS stations,
       count(DISTINCT station)::int AS n_stations
FROM station_folders
GROUP BY ALL
