-- uses: sweep_contents, current_entries
SELECT station, count(DISTINCT volume_id) AS n_volumes, count(sweep_id) AS n_groups,
       count(*) FILTER (starts_with(group_name, 'sweep_')) AS n_scans,
       coalesce(sum(c.n_rays), 0)::bigint AS n_rays, coalesce(sum(c.n_gates), 0)::bigint AS n_gates,
       coalesce(max(c.n_rays), 0)::int AS max_rays, coalesce(max(c.max_gates), 0)::int AS max_gates,
       list_sort(list_distinct(flatten(list(coalesce(c.moments, []))))) AS moments,
       (SELECT coalesce(sum(size_bytes), 0)::bigint FROM radar_volumes own JOIN current_entries USING (object_key)
        WHERE own.station = v.station) AS original_bytes
FROM radar_volumes v LEFT JOIN radar_sweeps USING (volume_id) LEFT JOIN sweep_contents c USING (sweep_id)
GROUP BY station
