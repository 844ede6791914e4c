SELECT DISTINCT try_strptime(left(object_key, 10), '%Y/%m/%d')::date AS file_day,
       split_part(object_key, '/', 4) AS station, object_key
FROM archive_objects
WHERE regexp_matches(object_key, '^\d{4}/\d\d/\d\d/') AND object_key NOT LIKE '0000%'
  AND len(string_split(object_key, '/')) >= 5 AND length(station) = 4 AND file_day IS NOT NULL
