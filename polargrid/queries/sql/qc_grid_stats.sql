-- uses: filled_cells
SELECT store_id, moment, count(*) AS n_filled, count(*) / min(ny * nx) AS coverage, avg(value) AS mean_value,
       stddev_pop(value) AS std_value, min(value) AS min_value, max(value) AS max_value
FROM filled_cells JOIN grid_stores USING (store_id)
WHERE moment IN ('DBZH', 'RHOHV', 'ZDR')
GROUP BY ALL
