-- uses: site_grids as target_grids, adaptive_cells, scans
WITH chosen AS (
    SELECT sweep_id, station, volume_ts
    FROM scans JOIN radar_volumes USING (volume_id)
    WHERE sweep_id IN (SELECT sweep_id FROM radar_rays WHERE coalesce(dbzh, rhohv, zdr) IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY volume_id ORDER BY scan_rank) <= 2
)
SELECT sweep_id, moment, station, volume_ts, count(*) / 6400 AS coverage, avg(reading) AS mean_value,
       stddev_pop(reading) AS std_value, min(reading) AS min_value, max(reading) AS max_value
FROM chosen JOIN adaptive_cells USING (sweep_id)
WHERE moment <> 'PHIDP'
GROUP BY ALL
