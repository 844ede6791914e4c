-- uses: volume_files, filter_candidates
SELECT object_key, row_number() OVER (ORDER BY md5('42:' || object_key), object_key)::int AS draw,
       station, file_ts, size_bytes
FROM filter_candidates
WHERE (SELECT max(file_ts)::date FROM volume_files) - file_ts::date BETWEEN 1 AND 31
QUALIFY draw <= 4
