SELECT store_id, run_id, station, volume_ts, station || '/' || strftime(volume_ts, '%Y%m%d_%H%M%S') AS output_name,
       if(error_text IS NULL, 'saved', 'error') AS status,
       CASE WHEN error_text IS NULL THEN coalesce(len(variable_names), 0)::int END AS n_variables,
       CASE WHEN error_text IS NULL THEN ny END AS ny, CASE WHEN error_text IS NULL THEN nx END AS nx, error_text
FROM grid_stores
