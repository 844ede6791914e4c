-- uses: current_entries, sweep_contents
WITH drawn AS (
    SELECT * FROM radar_volumes JOIN current_entries USING (object_key)
    WHERE ends_with(object_key, '_V06') AND size_bytes > 500000
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY md5(object_key), volume_id) = 1
)
SELECT station,
       printf('sweep_%02d', row_number() OVER (PARTITION BY station ORDER BY group_idx, sweep_id) - 1) AS store_group,
       volume_id, group_name, string_split(object_key, '/')[-1] AS original_filename, size_bytes AS original_size_bytes,
       count(*) OVER (PARTITION BY station)::int AS num_sweeps, coalesce(c.n_rays, 0) AS n_rays,
       coalesce(c.n_gates, 0) AS n_gates
FROM drawn JOIN radar_sweeps USING (volume_id) LEFT JOIN sweep_contents c USING (sweep_id)
