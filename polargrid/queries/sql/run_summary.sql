SELECT run_id, count(*) FILTER (saved) AS n_saved, count(*) FILTER (NOT saved) AS n_errors,
       coalesce(list(DISTINCT station ORDER BY station) FILTER (saved), []) AS stations,
       min(volume_ts) FILTER (saved) AS earliest, max(volume_ts) FILTER (saved) AS latest,
       coalesce(list(store_id ORDER BY store_id) FILTER (saved), []) AS store_ids
FROM (SELECT *, error_text IS NULL AS saved FROM grid_stores)
GROUP BY run_id
