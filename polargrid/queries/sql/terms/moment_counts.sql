-- uses: ray_lists
SELECT sweep_id, moment, sum(len(readings))::bigint AS n_points, sum(len(valid))::bigint AS n_valid,
       sum(list_sum(valid)) AS total, sum(len(list_filter(valid, lambda v: v > 0.9)))::bigint AS n_high,
       sum(len(list_filter(readings,
                           lambda v: NOT isnan(v) AND v <> -33
                                AND (v < bounds[1] OR v > bounds[2]))))::bigint AS n_outside
FROM (
    SELECT *, list_filter(readings, lambda v: isfinite(v) AND v <> -33) AS valid,
           CASE moment WHEN 'DBZH' THEN [-40, 70] WHEN 'RHOHV' THEN [0, 1] WHEN 'ZDR' THEN [-5, 8] END AS bounds
    FROM ray_lists
)
GROUP BY ALL
