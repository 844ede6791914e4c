-- uses: optimal_chunks
SELECT store_id, moment, list_transform(range(0, ny, height), lambda y: least(height, ny - y)::int) AS y_chunks,
       list_transform(range(0, nx, width), lambda x: least(width, nx - x)::int) AS x_chunks
FROM (SELECT DISTINCT store_id, moment FROM grid_tiles) JOIN optimal_chunks USING (store_id)
