-- uses: station_output_comparison
SELECT variable_name, count(DISTINCT store_id) AS n_stations,
       row_number() OVER (ORDER BY n_stations DESC, variable_name)::int AS variable_rank
FROM (SELECT store_id, unnest(variable_names) AS variable_name
      FROM station_output_comparison JOIN grid_stores USING (store_id))
WHERE variable_name IS NOT NULL
GROUP BY variable_name
QUALIFY variable_rank <= 10
