-- uses: filled_cells
SELECT store_id, iy::int AS iy, ix::int AS ix, moment, value AS reading
FROM filled_cells
WHERE moment IN ('DBZH', 'RHOHV', 'ZDR', 'PHIDP', 'VRADH', 'CCORH')
