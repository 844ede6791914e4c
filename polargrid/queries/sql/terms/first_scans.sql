-- uses: scans
SELECT sweep_id, station, volume_ts FROM scans JOIN radar_volumes USING (volume_id) WHERE scan_rank = 1
