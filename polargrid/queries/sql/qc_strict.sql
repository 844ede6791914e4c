-- uses: rays
SELECT sweep_id,
       bool_and(len(dbzh) = len(list_filter(dbzh, lambda v: v BETWEEN -40 AND 70 AND v <> -33))) AS dbzh_flawless,
       bool_and(len(rhohv) = len(list_filter(rhohv, lambda v: v BETWEEN 0 AND 1))) AS rhohv_flawless,
       bool_and(len(zdr) = len(list_filter(zdr, lambda v: v BETWEEN -5 AND 8))) AS zdr_flawless,
       sum(len(list_filter(dbzh, lambda v: v <> -33))) / nullif(sum(len(dbzh)), 0) AS dbzh_raw_coverage,
       sum(len(list_filter(rhohv, lambda v: v <> -33))) / nullif(sum(len(dbzh)), 0) AS rhohv_raw_coverage,
       sum(len(list_filter(zdr, lambda v: v <> -33))) / nullif(sum(len(dbzh)), 0) AS zdr_raw_coverage,
       sum(len(list_filter(phidp, lambda v: v <> -33))) / nullif(sum(len(dbzh)), 0) AS phidp_raw_coverage
FROM rays
GROUP BY sweep_id
