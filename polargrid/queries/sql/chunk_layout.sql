-- uses: sweep_contents
SELECT *, CASE WHEN dim_size <= 100 THEN dim_size WHEN dim_size <= 1000 THEN dim_size // 2 ELSE 500 END AS chunk_size,
       list_transform(range(0, dim_size, chunk_size),
                      lambda start: least(chunk_size, dim_size - start)::int) AS chunk_lengths
FROM (SELECT sweep_id, unnest(['azimuth', 'range']) AS dim_name, unnest([n_rays, max_gates])::int AS dim_size
      FROM sweep_contents)
WHERE dim_size >= 1
