-- uses: valid_sources
-- Reads target_grids (sweep_id, n, lat_min, lat_max, lon_min, lon_max), which the file that uses it names first.
WITH sources AS (
    SELECT sweep_id, n, moment, reading, ray_idx::bigint * 4294967296 + gate_idx AS tie_order,
           lat - lat_min AS y, lon - lon_min AS x,
           (lat_max - lat_min) / (n - 1) AS dy, (lon_max - lon_min) / (n - 1) AS dx
    FROM valid_sources JOIN target_grids USING (sweep_id)
    WHERE n_valid >= 10
), in_rows AS (
    SELECT *, unnest(if(dy = 0, range(n), range(greatest(0, least(n, (y - 0.05) / dy))::int,
                                                 greatest(0, least(n, (y + 0.05) / dy + 1))::int))) AS iy
    FROM sources
), in_cells AS (
    SELECT *, unnest(if(dx = 0, range(n), range(greatest(0, least(n, (x - 0.05) / dx))::int,
                                                 greatest(0, least(n, (x + 0.05) / dx + 1))::int))) AS ix
    FROM in_rows
), nearest AS (
    SELECT sweep_id, n, moment, iy::int AS iy, ix::int AS ix, min(d) AS distance,
           arg_min(reading, (d * 1e17)::bigint * 18446744073709551616 + tie_order) AS reading
    FROM (SELECT *, sqrt((y - iy * dy) * (y - iy * dy) + (x - ix * dx) * (x - ix * dx)) AS d FROM in_cells)
    WHERE d <= 0.05
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sweep_id, n, moment ORDER BY distance) AS place FROM nearest
)
-- A middle cell with no source within 0.05 puts three times the median above 0.05.
SELECT *, least(0.05, 3 * (min(if(place = (n * n + 1) // 2, distance, NULL)) OVER layer
                           + min(if(place = n * n // 2 + 1, distance, NULL)) OVER layer) / 2) AS cutoff
FROM ranked
WINDOW layer AS (PARTITION BY sweep_id, n, moment)
QUALIFY distance <= cutoff
