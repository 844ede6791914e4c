-- uses: gridded_stores, tiles, filled_cells
WITH named AS (
    SELECT store_id, unnest(variable_names) AS moment FROM grid_stores UNION SELECT store_id, moment FROM tiles
), counted AS (
    SELECT store_id, moment, count(*) AS n_all, count(*) FILTER (len(cells) < chunk_ny::bigint * chunk_nx) AS n_short
    FROM tiles JOIN gridded_stores USING (store_id) GROUP BY ALL
), filled AS (
    SELECT store_id, moment, count(*) AS n_filled, min(value) AS min_value, max(value) AS max_value
    FROM filled_cells GROUP BY ALL
)
SELECT store_id, moment, ny, nx, lat_min, lat_max, lon_min, lon_max,
       coalesce(list_contains(variable_names, moment), false) AS declared, coalesce(n_all, 0) AS n_tiles,
       coalesce(n_short, 0) AS n_short_tiles, coalesce(n_filled, 0) / (ny * nx) AS coverage, min_value, max_value
FROM named JOIN gridded_stores USING (store_id) LEFT JOIN counted USING (store_id, moment)
     LEFT JOIN filled USING (store_id, moment)
WHERE moment IS NOT NULL
