-- uses: gridded_stores, filled_cells
WITH kept AS (
    SELECT * FROM gridded_stores
    QUALIFY row_number() OVER (PARTITION BY station, volume_ts ORDER BY written_at DESC, store_id DESC) = 1
), steps AS (
    SELECT *, min(volume_ts) OVER series AS series_start, ((row_number() OVER series - 1) // 10)::int AS chunk_t
    FROM kept
    WINDOW series AS (PARTITION BY station, ny, nx, lat_min, lat_max, lon_min, lon_max ORDER BY volume_ts)
), echoes AS (
    SELECT * FROM filled_cells WHERE moment = 'DBZH'
), blocks AS (
    SELECT DISTINCT station, series_start, chunk_t, (iy // 50)::int AS chunk_y, (ix // 50)::int AS chunk_x,
           least(50, ny - 50 * chunk_y) AS n_rows, least(50, nx - 50 * chunk_x) AS n_cols
    FROM steps JOIN echoes USING (store_id)
), places AS (
    SELECT *, 50 * chunk_y + p // n_cols AS iy, 50 * chunk_x + p % n_cols AS ix
    FROM (SELECT *, unnest(range(n_rows * n_cols)) AS p FROM blocks JOIN steps USING (station, series_start, chunk_t))
)
SELECT station, series_start, chunk_t, chunk_y, chunk_x, list(DISTINCT volume_ts ORDER BY volume_ts) AS step_times,
       n_rows, n_cols, list(value ORDER BY volume_ts, p) AS cells
FROM places LEFT JOIN echoes USING (store_id, iy, ix)
GROUP BY ALL
