-- uses: requests
WITH trimmed AS (
    SELECT request_id, reply_text, trim(reply_text, E' \t\r\n') AS t FROM requests
), bodies AS (
    SELECT request_id, reply_text, 'fenced' AS way,
           if(t LIKE '```%', split_part(substr(t, if(t LIKE '```json%', 8, 4)), '```', 1), t) AS body FROM trimmed
    UNION ALL
    SELECT request_id, reply_text, 'prose', regexp_extract(reply_text, '(?s)\{.*\}') FROM trimmed
), checked AS (
    -- DuckDB also accepts trailing commas, NaN and Infinity, which standard JSON doesn't have.
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') AND NOT regexp_matches(
                  regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf') THEN body END AS doc
    FROM bodies
), members AS (
    SELECT request_id, way, map_from_entries(list((name, last_value))) AS m
    FROM (SELECT request_id, way, e.key AS name, arg_max_null(e.value, e.id) AS last_value
          FROM checked, json_each(doc) e GROUP BY ALL)
    GROUP BY ALL
)
SELECT request_id, way, reply_text, doc IS NOT NULL AS is_object, map_keys(m) AS names,
       coalesce(json_type(m['stations']), 'NULL') = 'NULL' AS no_stations,
       CASE WHEN json_type(m['stations']) = 'ARRAY'
                 AND list_filter(json_type(m['stations'], '$[*]'), lambda kind: kind <> 'VARCHAR') = []
            THEN m['stations'] ->> '$[*]' END AS stations,
       coalesce(json_type(m['confidence']), 'NULL') = 'NULL' AS no_confidence,
       CASE WHEN json_type(m['confidence']) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN m['confidence']::double END AS confidence,
       list_transform([m['start_time'] ->> '$', m['end_time'] ->> '$'], lambda text:
           CASE WHEN text NOT LIKE '0000%' AND regexp_full_match(
                    text, '\d{4}-\d\d-\d\d' || if(way = 'prose', '-', '[T -]') || '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                THEN try_cast(left(text, 10) || ' ' || substr(text, 12) AS timestamp) END) AS times
FROM checked LEFT JOIN members USING (request_id, way)
