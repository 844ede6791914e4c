SELECT DISTINCT ON (sweep_id, ray_idx) radar_rays.*,
       greatest(0, len(dbzh), len(rhohv), len(zdr), len(phidp), len(vradh), len(ccorh)) AS n_gates,
       CASE WHEN time_ms BETWEEN 0 AND 4e12 THEN epoch_ms(try_cast(floor(time_ms) AS bigint)) END AS ray_ts,
       if(isfinite(latitude), latitude, 40) AS lat0, if(isfinite(longitude), longitude, -96) AS lon0,
       NOT coalesce(isfinite(latitude) AND isfinite(longitude), false) AS location_defaulted, altitude
FROM radar_rays LEFT JOIN radar_sites USING (station)
