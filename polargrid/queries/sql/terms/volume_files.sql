-- uses: catalog_ingest
SELECT object_key, station, file_ts, size_bytes, last_modified, version FROM catalog_ingest WHERE status = 'ok'
