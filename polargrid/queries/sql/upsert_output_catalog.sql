SELECT station, volume_ts, store_id, run_id, written_at, coordinate_system,
       coalesce(len(variable_names), 0)::int AS n_variables,
       min(written_at) OVER (PARTITION BY station, volume_ts) AS first_written_at,
       station || '/' || strftime(volume_ts, '%Y%m%d_%H%M%S') AS output_name
FROM grid_stores
WHERE error_text IS NULL
QUALIFY row_number() OVER (PARTITION BY station, volume_ts ORDER BY written_at DESC, store_id DESC) = 1
