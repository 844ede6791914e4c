-- uses: station_output_comparison
SELECT 'transformed' AS category, count(*) AS n_stations FROM station_output_comparison WHERE transformed
UNION ALL SELECT 'metadata_only', count(*) FROM station_output_comparison WHERE NOT transformed
UNION ALL SELECT 'total_processed', count(*) FROM station_output_comparison
UNION ALL SELECT 'original', count(DISTINCT station) FROM radar_volumes
