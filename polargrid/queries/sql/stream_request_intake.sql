-- uses: parse_replies, match_reply_requests, current_entries
SELECT request_id, parsed, count(object_key) AS n_files, count(DISTINCT station) AS n_stations,
       coalesce(sum(size_bytes), 0)::bigint AS total_bytes,
       coalesce(list(object_key ORDER BY object_key) FILTER (object_key IS NOT NULL), []) AS object_keys
FROM parse_replies LEFT JOIN match_reply_requests USING (request_id) LEFT JOIN current_entries USING (object_key)
GROUP BY ALL
