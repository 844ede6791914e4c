SELECT station, store_id, volume_ts, coordinate_system IS NOT DISTINCT FROM 'cartesian' AS transformed,
       coalesce(len(variable_names), 0)::int AS n_variables,
       station IN (SELECT station FROM radar_volumes) AS in_original
FROM grid_stores
WHERE error_text IS NULL
QUALIFY row_number() OVER (
    PARTITION BY station
    ORDER BY transformed DESC, if(transformed, -1, 1) * epoch_us(written_at), if(transformed, -1, 1) * store_id) = 1
