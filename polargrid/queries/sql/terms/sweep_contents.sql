-- uses: rays, ray_lists
SELECT sweep_id, n_rays, n_gates, max_gates, coalesce(moments, []) AS moments
FROM (SELECT sweep_id, count(*) AS n_rays, sum(n_gates)::bigint AS n_gates, max(n_gates) AS max_gates
      FROM rays GROUP BY ALL)
     LEFT JOIN (SELECT sweep_id, list(DISTINCT moment ORDER BY moment) AS moments
                FROM ray_lists WHERE readings IS NOT NULL GROUP BY ALL) USING (sweep_id)
