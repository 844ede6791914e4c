-- uses: rays
SELECT station, time_bucket(INTERVAL 10 MINUTE, ray_ts) AS window_start, count(*) AS n_rays,
       count(*) FILTER (received_at > ray_ts + INTERVAL 600 SECOND) AS n_late,
       sum(len(valid)) / nullif(sum(len(dbzh)), 0) AS dbzh_coverage, max(list_max(valid)) AS dbzh_max
FROM (SELECT *, list_filter(dbzh, lambda v: isfinite(v) AND v <> -33) AS valid FROM rays WHERE ray_ts IS NOT NULL)
GROUP BY ALL
