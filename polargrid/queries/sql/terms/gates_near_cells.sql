-- uses: placed_gates
-- The model grid's step is more than twice the distance limit, so only a gate's closest cell can be in reach.
SELECT *, sqrt((lat_flat - (39 + iy * 2 / 99)) ** 2 + (lon_flat - (-97 + ix * 2 / 99)) ** 2) AS distance
FROM (SELECT *, least(greatest(round((lat_flat - 39) * 99 / 2), 0), 99)::int AS iy,
             least(greatest(round((lon_flat + 97) * 99 / 2), 0), 99)::int AS ix FROM placed_gates)
WHERE distance <= 0.01
