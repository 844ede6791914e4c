-- uses: volume_files
SELECT * EXCLUDE (version) FROM volume_files
QUALIFY row_number() OVER (PARTITION BY station ORDER BY file_ts, object_key) <= 3
