-- uses: volume_files
SELECT * EXCLUDE (version) FROM volume_files WHERE ends_with(object_key, '_V06') AND size_bytes > 500000
