-- uses: gridded_stores, tiles
SELECT store_id, moment, tile_y::bigint * chunk_ny + p // chunk_nx AS iy,
       tile_x::bigint * chunk_nx + p % chunk_nx AS ix, value
FROM (SELECT * EXCLUDE (cells), unnest(cells) AS value, unnest(range(len(cells))) AS p FROM tiles)
     JOIN gridded_stores USING (store_id)
WHERE p // chunk_nx < chunk_ny AND iy BETWEEN 0 AND ny - 1 AND ix BETWEEN 0 AND nx - 1 AND isfinite(value)
