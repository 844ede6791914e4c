SELECT if(count(*) > 0, 150, 100) AS n,
       coalesce(min(latitude) - greatest(0.5, 0.2 * (max(latitude) - min(latitude))), 39) AS lat_min,
       coalesce(max(latitude) + greatest(0.5, 0.2 * (max(latitude) - min(latitude))), 41) AS lat_max,
       coalesce(min(longitude) - greatest(0.5, 0.2 * (max(longitude) - min(longitude))), -97) AS lon_min,
       coalesce(max(longitude) + greatest(0.5, 0.2 * (max(longitude) - min(longitude))), -95) AS lon_max
FROM radar_sites
WHERE isfinite(latitude) AND isfinite(longitude) AND station IN (SELECT station FROM radar_volumes)
