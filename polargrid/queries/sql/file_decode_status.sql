-- uses: volume_files, decoded_keys, scans
SELECT object_key, station, file_ts, size_bytes,
       CASE WHEN volume_id IS NULL THEN 'minimal' WHEN count(sweep_id) = 0 THEN 'no_scans' ELSE 'decoded' END AS status,
       volume_id, count(sweep_id)::int AS sweep_count, CASE WHEN volume_id IS NULL THEN 1 END AS qc_flag
FROM volume_files LEFT JOIN decoded_keys USING (object_key) LEFT JOIN scans USING (volume_id)
GROUP BY object_key, station, file_ts, size_bytes, volume_id
