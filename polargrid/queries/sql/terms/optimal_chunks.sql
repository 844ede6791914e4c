-- uses: gridded_stores
SELECT store_id, ny, nx, CASE WHEN ny <= 100 THEN ny WHEN ny <= 1000 THEN ny // 2 ELSE 500 END AS height,
       CASE WHEN nx <= 100 THEN nx WHEN nx <= 1000 THEN nx // 2 ELSE 500 END AS width
FROM gridded_stores
