-- uses: scans
SELECT sweep_id, volume_id, scan_rank, sweep_count, scan_rank = 1 AS is_first, scan_rank <= 3 AS in_first_three,
       coalesce(sweep_number IN (0, 1, 2, 3), false)
           AND count(*) FILTER (sweep_number IN (0, 1, 2, 3))
                OVER (PARTITION BY volume_id ORDER BY scan_rank) <= 3 AS in_listed,
       sweep_id IN (SELECT sweep_id
                    FROM radar_rays WHERE coalesce(dbzh, rhohv, zdr, phidp, vradh) IS NOT NULL) AS has_moments
FROM scans
