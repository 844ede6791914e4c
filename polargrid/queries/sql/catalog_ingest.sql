-- uses: current_entries
WITH parts AS (
    SELECT *, regexp_extract(
        object_key, '^(\d{4}/\d\d/\d\d)/([A-Z]{4})/([A-Z]{4})(\d{8}_\d{6})(_[^/]*)?$',
        ['day_folder', 'station_folder', 'code', 'stamp', 'suffix']) AS p
    FROM current_entries
), judged AS (
    SELECT *, try_strptime(p.stamp, '%Y%m%d_%H%M%S') AS ts,
           CASE WHEN p.code = '' THEN 'bad_name'
                WHEN ts IS NULL OR p.stamp LIKE '0000%' THEN 'bad_time'
                WHEN p.code <> p.station_folder OR replace(p.day_folder, '/', '') <> left(p.stamp, 8) THEN 'misfiled'
                ELSE 'ok' END AS status
    FROM parts
)
SELECT object_key, size_bytes, last_modified, status,
       CASE WHEN status = 'ok' THEN p.code END AS station,
       CASE WHEN status = 'ok' THEN ts END AS file_ts,
       CASE WHEN status = 'ok' THEN nullif(regexp_extract(p.suffix, '^_(V\d\d)', 1), '') END AS version
FROM judged
