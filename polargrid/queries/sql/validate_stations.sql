SELECT job_id, list_filter(pieces, lambda p: regexp_full_match(p, '[A-Z]{4}')) AS valid_codes,
       list_filter(pieces, lambda p: NOT regexp_full_match(p, '[A-Z]{4}')) AS invalid_codes
FROM (
    SELECT job_id, list_transform(coalesce(string_split(stations, ','), []), lambda p:
               translate(trim(p, E' \t\r\n'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS pieces
    FROM batch_requests
)
