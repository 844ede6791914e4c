SELECT * FROM archive_objects
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY last_modified DESC, size_bytes DESC) = 1
