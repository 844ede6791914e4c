-- uses: scans, current_entries, qc_bounds, qc_coverage, qc_signal
SELECT sweep_id, station, volume_ts, string_split(object_key, '/')[-1] AS file_name, size_bytes,
       dbzh_bounds, rhohv_bounds, zdr_bounds, dbzh_coverage, rhohv_coverage, zdr_coverage, phidp_coverage,
       mean_correlation, high_correlation_fraction
FROM scans JOIN radar_volumes USING (volume_id) LEFT JOIN current_entries USING (object_key)
     JOIN qc_bounds USING (sweep_id) JOIN qc_coverage USING (sweep_id) JOIN qc_signal USING (sweep_id)
