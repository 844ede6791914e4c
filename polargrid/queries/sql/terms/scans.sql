SELECT *, row_number() OVER (PARTITION BY volume_id ORDER BY group_idx, sweep_id)::int AS scan_rank,
       count(*) OVER (PARTITION BY volume_id)::int AS sweep_count
FROM radar_sweeps
WHERE starts_with(group_name, 'sweep_')
