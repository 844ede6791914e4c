-- uses: ray_lists, sweep_contents
WITH lines AS (
    SELECT sweep_id, moment, readings, max_gates,
           row_number() OVER (PARTITION BY sweep_id, moment ORDER BY ray_idx) - 1 AS line
    FROM ray_lists JOIN sweep_contents USING (sweep_id)
    WHERE list_contains(moments, moment)
)
SELECT sweep_id, moment, (line // 30)::int AS azimuth_chunk, (gate // 16)::int AS range_chunk,
       count(DISTINCT line)::int AS n_rays, count(DISTINCT gate)::int AS n_gates,
       list(value ORDER BY line, gate) AS readings
FROM (SELECT sweep_id, moment, line, unnest(range(max_gates)) AS gate, unnest(readings) AS value FROM lines)
GROUP BY ALL
