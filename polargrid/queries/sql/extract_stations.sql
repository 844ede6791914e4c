-- uses: requests
WITH known AS (
    SELECT station, place FROM radar_sites WHERE is_common
), texts AS (
    SELECT request_id, coalesce(query_text, '') AS typed,
           translate(typed, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS shouted,
           (SELECT coalesce(list(station ORDER BY station), []) FROM known) AS known_codes
    FROM requests
), found AS (
    SELECT *, list_filter(regexp_split_to_array(shouted, '[^\pL\pN_]'),
                          lambda word: regexp_full_match(word, 'K[A-Z]{3}') AND word IN known_codes) AS codes,
           (SELECT min(station) FROM known
            WHERE contains(shouted, station) OR (place <> '' AND contains(typed, place))) AS mentioned
    FROM texts
)
SELECT request_id,
       CASE WHEN codes <> [] THEN codes
            WHEN mentioned IS NOT NULL THEN [mentioned] ELSE known_codes[:1] END AS stations,
       CASE WHEN codes <> [] THEN 'code' WHEN mentioned IS NOT NULL THEN 'alias' ELSE 'default' END AS found_by
FROM found
