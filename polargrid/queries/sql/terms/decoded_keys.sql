SELECT object_key, min(volume_id) AS volume_id FROM radar_volumes GROUP BY object_key
