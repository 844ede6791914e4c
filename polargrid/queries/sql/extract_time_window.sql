-- uses: requests
WITH worded AS (
    SELECT request_id, submitted_at AS sent, lower(coalesce(query_text, '')) AS t,
           date_trunc('day', submitted_at)::timestamp AS day0,
           regexp_extract(t, '\d{4}-\d{1,2}-\d{1,2}') AS spelled,
           CASE WHEN spelled NOT LIKE '0000%' THEN try_strptime(spelled, '%Y-%m-%d') END AS named,
           coalesce(nullif(regexp_extract(t, 'last (\d+) hour', 1), '')::double, 3) AS n,
           CASE WHEN t LIKE '%yesterday%' THEN 'yesterday' WHEN t LIKE '%today%' THEN 'today'
                WHEN t LIKE '%last%' THEN 'last' WHEN spelled <> '' THEN 'date' ELSE 'default' END AS time_rule
    FROM requests
), in_minutes AS (
    SELECT *, CASE time_rule
        WHEN 'yesterday' THEN (day0, if(regexp_matches(t, '2 ?pm|14:00'), -600, -720),
                               if(regexp_matches(t, '6 ?pm|18:00|2 ?pm|14:00'), -360, -480))
        WHEN 'today' THEN CASE WHEN t LIKE '%morning%' THEN (day0, 360, 720)
                               WHEN t LIKE '%afternoon%' THEN (day0, 720, 1080) ELSE (day0, 720, 960) END
        WHEN 'last' THEN CASE WHEN t LIKE '%hour%' THEN CASE WHEN n <= 1000000 THEN (sent, -30 - 60 * n::int, -30) END
                              WHEN t LIKE '%night%' THEN (day0, -360, -1) ELSE (sent, -420, -60) END
        WHEN 'date' THEN (named, if(regexp_matches(t, '6 ?am'), 360, 720),
                          if(t LIKE '%noon%' OR (regexp_matches(t, '6 ?am') AND NOT regexp_matches(t, '6 ?pm')), 720,
                             1080))
        ELSE (day0, -600, -360) END::struct(base timestamp, opens bigint, closes bigint) AS w
    FROM worded
)
SELECT request_id, time_rule, w.base + to_minutes(w.opens) AS start_ts, w.base + to_minutes(w.closes) AS end_ts
FROM in_minutes
