-- uses: station_folders
SELECT file_day, station, count(*) AS n_objects,
       row_number() OVER (PARTITION BY file_day ORDER BY station)::int AS station_rank,
       station_rank <= 10 AS in_default_run
FROM station_folders
WHERE regexp_matches(station, '[A-Z]') AND NOT regexp_matches(station, '[a-z]')
GROUP BY file_day, station
