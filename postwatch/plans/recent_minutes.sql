-- The last three per-minute readings, position 1 for the oldest.
WITH b AS (SELECT min(epoch_us(ts) // 60000000) AS lo, max(epoch_us(ts) // 60000000) AS hi FROM posts),
g AS (SELECT unnest(generate_series(greatest(lo, hi - 2), hi)) AS idx FROM b),
c AS (SELECT epoch_us(ts) // 60000000 AS idx, count(*) AS n FROM posts GROUP BY 1)
SELECT make_timestamp(g.idx * 60000000) AS window_start, make_timestamp((g.idx + 1) * 60000000) AS window_end,
       coalesce(c.n, 0)::BIGINT AS count, strftime(make_timestamp((g.idx + 1) * 60000000), '%H:%M') AS time,
       (row_number() OVER (ORDER BY g.idx))::INTEGER AS position
FROM g LEFT JOIN c USING (idx)
