-- uses: rays
SELECT station, floor(if(azimuth < 0, azimuth % 360 + 360, azimuth) % 360 / 10)::int AS sector, count(*) AS n_rays,
       coalesce(sum(len(dbzh)), 0)::bigint AS n_points,
       sum(len(list_filter(dbzh, lambda v: isfinite(v) AND v <> -33))) / nullif(n_points, 0) AS coverage,
       sum(len(list_filter(dbzh, lambda v: v IS NULL OR isnan(v)))) / nullif(n_points, 0) AS dropout,
       list_avg(list_filter(flatten(list(rhohv)), lambda v: isfinite(v) AND v <> -33)) AS mean_correlation
FROM rays
WHERE isfinite(azimuth)
GROUP BY station, sector
