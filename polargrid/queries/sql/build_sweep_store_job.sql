-- uses: sweep_contents
SELECT sweep_id, volume_id, group_name,
       coalesce(c.n_rays, 0)::bigint AS n_rays, coalesce(c.n_gates, 0)::bigint AS n_gates,
       list_max([metres FOR metres IN range_m[1:c.max_gates] IF isfinite(metres)]) AS farthest_range
FROM radar_sweeps LEFT JOIN sweep_contents c USING (sweep_id)
