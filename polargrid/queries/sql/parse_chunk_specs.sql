WITH kinds AS (
    SELECT job_id, CASE WHEN coalesce(rechunk_size, 'auto') = 'auto' THEN 'auto'
           WHEN rechunk_size = 'optimal' THEN 'optimal'
                        WHEN regexp_full_match(rechunk_size, '\d+') THEN 'time'
                        WHEN regexp_matches(rechunk_size, '[,:]') THEN 'listed' ELSE 'fallback' END AS kind,
           string_split(CASE kind WHEN 'time' THEN 'time:' || rechunk_size WHEN 'fallback' THEN 'time:1'
                                  WHEN 'listed' THEN rechunk_size ELSE '' END, ',') AS pieces
    FROM batch_requests
), entries AS (
    SELECT job_id, kind, place, CASE WHEN piece LIKE '%:%' THEN trim(split_part(piece, ':', 1), E' \t\r\n') END AS name,
           trim(substr(piece, strpos(piece, ':') + 1), E' \t\r\n') AS digits,
           CASE WHEN regexp_full_match(digits, '\d+') AND try_cast(digits AS int) BETWEEN 1 AND 999999999
                THEN digits::int END AS size,
           bool_or(name IS NOT NULL AND size IS NULL) OVER (PARTITION BY job_id) AS invalid
    FROM (SELECT job_id, kind, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM kinds)
)
SELECT job_id, if(invalid, 'invalid', kind) AS strategy,
       arg_max(size, place) FILTER (name = 'time' AND NOT invalid) AS time_chunk,
       arg_max(size, place) FILTER (name = 'azimuth' AND NOT invalid) AS azimuth_chunk,
       arg_max(size, place) FILTER (name = 'range' AND NOT invalid) AS range_chunk,
       arg_max(size, place) FILTER (name = 'y' AND NOT invalid) AS y_chunk,
       arg_max(size, place) FILTER (name = 'x' AND NOT invalid) AS x_chunk
FROM entries
GROUP BY ALL
