-- uses: optimal_chunks, filled_cells
WITH chunks AS (
    SELECT DISTINCT store_id, moment, (iy // height)::int AS chunk_y, (ix // width)::int AS chunk_x,
           chunk_y * height AS y0, chunk_x * width AS x0, least(height, ny - y0) AS n_rows,
           least(width, nx - x0) AS n_cols
    FROM filled_cells JOIN optimal_chunks USING (store_id)
), places AS (
    SELECT *, y0 + p // n_cols AS iy, x0 + p % n_cols AS ix
    FROM (SELECT *, unnest(range(n_rows * n_cols)) AS p FROM chunks)
)
SELECT store_id, moment, chunk_y, chunk_x, y0, x0, n_rows, n_cols, list(value ORDER BY p) AS cells
FROM places LEFT JOIN filled_cells USING (store_id, moment, iy, ix)
GROUP BY ALL
