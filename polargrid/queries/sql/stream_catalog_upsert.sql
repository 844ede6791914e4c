-- uses: volume_files
SELECT * EXCLUDE (version)
FROM volume_files
     JOIN (SELECT object_key, min(last_modified) AS first_modified FROM archive_objects GROUP BY ALL) USING (object_key)
